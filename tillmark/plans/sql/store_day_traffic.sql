SELECT store, date_id, sum(traffic_amt)::BIGINT AS traffic FROM ${traffic_rows} GROUP BY ALL
