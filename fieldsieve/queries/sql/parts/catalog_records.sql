-- The records of the field catalogue.
WITH exported AS (SELECT field_id AS id, * FROM field_catalog) FROM ${records}
