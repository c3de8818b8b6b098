SELECT DISTINCT gio_id, member_number FROM ${member_id_rows} WHERE gio_id IS NOT NULL AND member_number IS NOT NULL
