WITH exported AS (
    SELECT field_id AS id, * REPLACE ('' AS sample_value, '' AS sample_values) FROM field_catalog
), cells AS (SELECT field_id AS id, cell_text AS text FROM column_values WHERE cell_text <> '')
SELECT id AS field_id, * EXCLUDE (id, table_name, column_name, data_type) FROM ${analysed_from_cells}
