SELECT gio_id, prop_value AS union_id FROM identities WHERE prop_key = 'id_WMP_unionid'
