WITH placed AS (
    SELECT customer_id, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE AS cohort_month
    FROM oltp_orders SEMI JOIN oltp_customers USING (customer_id)
), cohorts AS (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM placed GROUP BY ALL
)
SELECT cohort_month, date_diff('month', cohort_month, order_date)::INTEGER AS months_since, cohort_size,
       count(DISTINCT customer_id) AS active_customers, count(*) AS order_count,
       active_customers / cohort_size AS retention
FROM placed JOIN cohorts USING (cohort_month) GROUP BY cohort_month, months_since, cohort_size
