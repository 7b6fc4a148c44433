-- The latest version of each field, drops included.
FROM (
    SELECT *, listed_at AS version_at, false AS is_dropped FROM field_catalog
    UNION ALL BY NAME
    SELECT *, changed_at AS version_at FROM field_changes
)
QUALIFY row_number() OVER (PARTITION BY field_id ORDER BY version_at DESC, change_id DESC NULLS LAST) = 1
