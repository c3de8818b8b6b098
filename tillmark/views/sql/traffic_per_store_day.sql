SELECT * FROM ${store_day_traffic}
