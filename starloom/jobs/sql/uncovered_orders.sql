-- The orders whose date no version of their customer covers.
-- with: point_in_time_lookup
SELECT order_id FROM point_in_time_lookup WHERE customer_key IS NULL
