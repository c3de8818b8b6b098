-- What the buyers of before 2023-10-31 spent in the ninety days from then on.
SELECT member_number, sum(if(date_id BETWEEN '2023-10-31' AND '2024-01-28', net, 0)) AS actual_sales
FROM ${sale_lines}
WHERE effective AND member_number IS NOT NULL
GROUP BY ALL
HAVING bool_or(purchase AND date_id < DATE '2023-10-31')
