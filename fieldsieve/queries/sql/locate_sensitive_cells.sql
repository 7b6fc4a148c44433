WITH hits AS (
    SELECT *, ['mobile_phone', 'email', 'id_number', 'bank_card', 'social_credit_code', 'secret_token']
        AS strong
    FROM ${cell_formats} WHERE list_has_any(found, strong)
), findings AS (
    SELECT field_id, row_no, strong, flatten(list(found)) AS found, count(*) AS hit_rows,
        make_timestamp(epoch_us(max(scanned_at))) AS last_hit_at
    FROM hits GROUP BY field_id, row_no, strong
)
SELECT field_id, row_no, coalesce(table_name, '') AS table_name, coalesce(column_name, '') AS column_name,
    [x FOR x IN strong IF list_contains(found, x)] AS pattern_names, hit_rows, last_hit_at
FROM findings LEFT JOIN field_catalog USING (field_id)
