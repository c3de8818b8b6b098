SELECT gio_id, crm_member_id FROM ${member_id_rows}
