-- Identity rows that carry a member id.
SELECT gio_id, prop_value AS crm_member_id,
       CASE WHEN regexp_full_match(prop_value, '[0-9]{1,18}') THEN prop_value::BIGINT END AS member_number
FROM identities
WHERE prop_key = 'id_CRM_memberid'
