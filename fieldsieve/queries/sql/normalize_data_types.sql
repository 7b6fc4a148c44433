WITH records AS ${catalog_records}
SELECT data_type, count(*) AS field_count, type_tokens, type_family FROM ${tokenized} GROUP BY ALL
