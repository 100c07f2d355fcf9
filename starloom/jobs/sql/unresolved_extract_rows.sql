-- with: failed_lookups
SELECT row_pos, array_to_string(misses, ', ') AS reason, len(misses)::INTEGER AS failed_lookups
FROM failed_lookups WHERE len(misses) > 0
