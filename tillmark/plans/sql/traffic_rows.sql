SELECT *, upper(brand_store_code) AS store
FROM store_daily
WHERE agg_type = 'BRAND' AND distributor <> 'LBR'
  AND date_id IS NOT NULL AND brand_store_code IS NOT NULL AND traffic_amt IS NOT NULL
