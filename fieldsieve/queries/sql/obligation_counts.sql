WITH owed AS (
    SELECT *, unnest(list_distinct(items)) AS item
    FROM (SELECT *, unnest(['control', 'legal_basis', 'risk_tag']) AS kind,
              unnest([controls, legal_basis, risk_tags]) AS items
          FROM ${analyze_fields})
)
SELECT kind, item, count(*) AS field_count, count(DISTINCT table_name) AS table_count,
    count(*) FILTER (level = 'L4') AS l4_count, count(*) FILTER (requires_review) AS review_count
FROM owed GROUP BY ALL
