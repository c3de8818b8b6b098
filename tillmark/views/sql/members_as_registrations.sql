SELECT * REPLACE (join_time::DATE::TIMESTAMP AS join_time), NULL::VARCHAR AS union_id, NULL::TIMESTAMP AS event_time
FROM members
