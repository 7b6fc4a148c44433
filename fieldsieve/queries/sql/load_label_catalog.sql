WITH filled AS (
    SELECT line_no, trim(coalesce(COLUMNS(* EXCLUDE (line_no)), ''), ${space}) FROM label_catalog
)
SELECT label_id, line_no, category, description, default_level,
    lower(COLUMNS('personal_info|important_data_hint')) IN ('true', '1', 'yes', 'y'),
    regexp_extract_all(COLUMNS('controls|keywords'), ${pipe_item})
FROM filled QUALIFY line_no = max(line_no) OVER (PARTITION BY label_id)
