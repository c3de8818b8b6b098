SELECT strftime(loaded_at, '%Y%m%d') AS dl_batch_date, count(*) AS lines FROM order_lines GROUP BY ALL
