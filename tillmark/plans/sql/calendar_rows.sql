-- The calendar under its report names, with store codes ready for matching.
SELECT event_store_type, event_name, sub_event_name, wecom_tag, event_start_dt, event_end_dt,
       brand_store_code AS event_brand_store_code, original_store_code AS event_original_store_code,
       reg_store_code AS event_reg_store_code, city_cn AS event_store_city,
       distributor_name AS event_store_distributor_name,
       upper(brand_store_code) AS event_till, upper(original_store_code) AS event_store,
       upper(reg_store_code) AS event_reg_store
FROM campaign_calendar
