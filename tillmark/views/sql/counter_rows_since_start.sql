SELECT * FROM ${reported_counter_rows} WHERE date_id >= DATE '2023-01-01'
