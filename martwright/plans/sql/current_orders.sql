-- One row per order: its row with the greatest extracted_at.
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY extracted_at DESC) AS rn FROM order_headers
) WHERE rn = 1
