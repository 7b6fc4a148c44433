WITH exported AS (SELECT field_id AS id, * FROM ${winning_versions} WHERE NOT is_dropped)
SELECT field_id, change_id, make_timestamp(epoch_us(version_at)) AS version_at,
    r.* EXCLUDE (id, metadata_text, matched_patterns, haystacks)
FROM ${records} r JOIN exported USING (id)
