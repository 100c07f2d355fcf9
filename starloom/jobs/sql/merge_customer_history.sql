-- with: new_customer_starts as customer_starts, customer_history
SELECT * REPLACE (customer_key + (SELECT coalesce(max(customer_key), 0) FROM customer_versions) AS customer_key),
       'inserted' AS action
FROM customer_history
UNION ALL
SELECT customer_key, customer_id, customer_name, segment, valid_from, coalesce(valid_to, first_new - 1),
       if(first_new IS NULL, is_current, 0),
       if(first_new IS NOT NULL AND (valid_to IS NULL OR is_current != 0), 'updated', 'unchanged')
FROM customer_versions
LEFT JOIN (SELECT customer_id, min(valid_from) AS first_new FROM customer_history GROUP BY ALL)
     USING (customer_id)
