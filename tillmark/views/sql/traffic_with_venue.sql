SELECT *, '内场' AS event_store_type FROM ${store_day_traffic}
