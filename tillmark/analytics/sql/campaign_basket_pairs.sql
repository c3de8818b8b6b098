WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY event_store_type, sku_code) AS holding,
           count(DISTINCT original_order_id) OVER (PARTITION BY event_store_type) AS all_baskets
    FROM (SELECT DISTINCT event_store_type, original_order_id, sku_code
          FROM ${covered_lines}
          WHERE purchase AND event_store_type IN ('内场', '外场')
            AND original_order_id IS NOT NULL AND sku_code IS NOT NULL)
)
SELECT event_store_type, a.sku_code AS sku_a, b.sku_code AS sku_b, count(*) AS baskets,
       max(a.holding) AS baskets_a, max(b.holding) AS baskets_b,
       count(*) * max(a.all_baskets) / (max(a.holding) * max(b.holding)) AS lift
FROM items a JOIN items b USING (event_store_type, original_order_id)
WHERE a.sku_code < b.sku_code
GROUP BY ALL
HAVING count(*) >= 3
