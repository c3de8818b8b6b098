WITH sold AS (
    SELECT * FROM ${lines_with_campaigns} WHERE purchase AND sku_code IS NOT NULL
), usual AS (
    SELECT sku_code, sum(sales_qty) / sum(sum(sales_qty)) OVER () AS share
    FROM sold
    WHERE campaigns = []
    GROUP BY sku_code
), promoted AS (
    SELECT event_name, sku_code, sum(sales_qty)::BIGINT AS units,
           units / sum(units) OVER (PARTITION BY event_name) AS unit_share
    FROM (SELECT *, unnest(campaigns) AS event_name FROM sold)
    GROUP BY event_name, sku_code
)
SELECT promoted.*, coalesce(share, 0) AS usual_share, unit_share / share AS lift_ratio
FROM promoted LEFT JOIN usual USING (sku_code)
