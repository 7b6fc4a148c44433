-- Whether the column `body` is JSON without the trailing commas and NaNs that DuckDB accepts.
coalesce(json_valid(body) AND NOT regexp_matches(
    regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'), false)
