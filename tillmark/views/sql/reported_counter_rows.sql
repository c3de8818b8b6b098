SELECT * FROM store_daily WHERE agg_type = 'BRAND' AND distributor <> 'LBR'
