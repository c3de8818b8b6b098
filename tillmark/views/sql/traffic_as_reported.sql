SELECT store, date_id, traffic::DOUBLE AS traffic FROM ${store_day_traffic}
