WITH cells AS (SELECT field_id AS id, cell_text AS text FROM column_values)
SELECT id AS field_id, * EXCLUDE (id, total_length) FROM ${profiles}
