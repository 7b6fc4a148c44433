-- The filled cells of the scan, each with the formats `found` in it.
SELECT *, ${formats_in_text} AS found
FROM (SELECT *, cell_text AS text FROM column_values WHERE cell_text <> '')
