WITH RECURSIVE members(head, member) AS (
    SELECT entity_id, entity_id FROM entities
    UNION
    SELECT head, entity_id FROM members JOIN entities ON parent_id = member
)
SELECT head AS entity_id, year(period) AS yr, count(DISTINCT member) AS n_reporting,
       sum(COLUMNS('.*_(volume|value)')) AS "\0"
FROM members JOIN payments ON payments.entity_id = member
GROUP BY head, yr
