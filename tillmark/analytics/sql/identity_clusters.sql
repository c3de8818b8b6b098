SELECT DISTINCT gio_id, cluster_id,
       count(DISTINCT gio_id) OVER (PARTITION BY cluster_id) AS tracking_ids,
       count(DISTINCT member_number) OVER (PARTITION BY cluster_id) AS member_numbers
FROM ${reachable_ids} LEFT JOIN ${member_links} USING (gio_id)
