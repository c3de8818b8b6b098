SELECT event_id, gio_id, union_id FROM ${completed_registrations} LEFT JOIN ${union_id_rows} USING (gio_id)
