SELECT * EXCLUDE (dl_batch_date, dl_load_time) FROM ${campaign_registrations} WHERE event_store_type = '内场'
