SELECT scan_day, pattern_name, count(*) AS hit_count, count(DISTINCT field_id) AS field_count, value_count
FROM (SELECT make_timestamp(epoch_us(scanned_at))::DATE AS scan_day, field_id,
          unnest(found) AS pattern_name, count(*) OVER (PARTITION BY scan_day) AS value_count
      FROM ${cell_formats})
GROUP BY ALL
