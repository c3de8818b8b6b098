WITH buyers AS (
    SELECT member_number, (DATE '2024-01-29' - max(date_id) FILTER (purchase))::INTEGER AS recency_days,
           count(DISTINCT date_id) FILTER (purchase) AS purchase_days, sum(net)::DECIMAL(29, 2) AS net_sales
    FROM ${sale_lines}
    WHERE effective AND member_number IS NOT NULL AND date_id < DATE '2024-01-29'
    GROUP BY ALL
    HAVING bool_or(purchase)
)
SELECT *,
       (1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER ())::INTEGER AS r_score,
       (1 + 5 * (rank() OVER (ORDER BY purchase_days) - 1) // count(*) OVER ())::INTEGER AS f_score,
       (1 + 5 * (rank() OVER (ORDER BY net_sales) - 1) // count(*) OVER ())::INTEGER AS m_score
FROM buyers
