-- Each tracking id with the smallest one that a chain of shared ids leads to.
WITH RECURSIVE ties AS (
    SELECT gio_id, 'member ' || member_number AS shared FROM ${member_links}
    UNION
    SELECT gio_id, 'union ' || union_id FROM ${union_id_rows} WHERE union_id <> '' AND gio_id IS NOT NULL
), reach(gio_id, reached) AS (
    SELECT gio_id, gio_id FROM identities WHERE gio_id IS NOT NULL
    UNION
    SELECT reach.gio_id, b.gio_id FROM reach JOIN ties a ON a.gio_id = reach.reached JOIN ties b USING (shared)
)
SELECT gio_id, min(reached) AS cluster_id FROM reach GROUP BY ALL
