SELECT * FROM ${adds_in_store_windows} UNION SELECT * EXCLUDE (wecom_tag) FROM ${adds_with_stand_tag}
