SELECT *, '20240129' AS dl_batch_date, TIMESTAMP '2024-01-29 08:00:00' AS dl_load_time FROM ${store_day_traffic}
