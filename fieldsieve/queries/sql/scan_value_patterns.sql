SELECT field_id, pattern_name, count(*) AS hit_count, value_count, count(*) / value_count AS hit_ratio
FROM (SELECT field_id, unnest(found) AS pattern_name, count(*) OVER (PARTITION BY field_id) AS value_count
      FROM ${cell_formats})
GROUP BY field_id, pattern_name, value_count
