WITH RECURSIVE codes AS (
    SELECT * FROM (SELECT entry_id, unnest(series_ids) AS code FROM bank_catalog) WHERE code IS NOT NULL
), reach(entry_id, other_id) AS (
    SELECT entry_id, entry_id FROM bank_catalog
    UNION
    SELECT r.entry_id, b.entry_id FROM reach r JOIN codes a ON a.entry_id = r.other_id JOIN codes b USING (code)
)
SELECT r.entry_id, min(other_id) AS group_id, count(DISTINCT other_id) AS group_entries,
       count(DISTINCT code) AS group_series
FROM reach r LEFT JOIN codes c ON c.entry_id = r.other_id
GROUP BY r.entry_id
