SELECT original_order_id, sum(net)::DECIMAL(29, 2) AS net_sales,
       CASE WHEN abs(sum(unpriced_sign)) < count(*) THEN net_sales END AS reported_sales
FROM ${sale_lines}
GROUP BY original_order_id
