-- The forecast to beat: each store's mean traffic of the last four weeks.
SELECT store, date_id, traffic AS actual_traffic, forecast
FROM (SELECT store, DATE '2024-01-01' + unnest(range(28))::INTEGER AS date_id, forecast
      FROM (SELECT store, coalesce(avg(traffic) FILTER (date_id >= DATE '2023-12-04'), 0) AS forecast
            FROM ${store_day_traffic}
            WHERE date_id < DATE '2024-01-01'
            GROUP BY ALL
            HAVING count(*) >= 56))
LEFT JOIN ${store_day_traffic} USING (store, date_id)
