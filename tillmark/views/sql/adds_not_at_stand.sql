SELECT * FROM ${adds_in_store_windows} ANTI JOIN ${adds_with_stand_tag} USING (unionId, sub_event_name)
