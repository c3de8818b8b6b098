SELECT original_store_code, count(*) AS lines, upper(original_store_code) AS store FROM order_lines GROUP BY ALL
