WITH cells AS ${warehouse_cells}, exported AS (
    SELECT DISTINCT id, id.table_name, '' AS table_comment, id.column_name, '' AS column_comment,
        id.data_type, '' AS sample_value, '' AS sample_values, '' AS business_context,
        '' AS nullable, '' AS is_primary_key, '' AS is_unique
    FROM cells
)
SELECT * EXCLUDE (id) FROM ${analysed_from_cells}
