WITH cells AS (SELECT id, unnest(samples || ['']) AS text FROM ${catalog_records})
SELECT id AS field_id, * EXCLUDE (id, total_length) FROM ${profiles}
