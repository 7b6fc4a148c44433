-- Clean records with their formats and rule haystack, from `exported(id, <export columns>)`.
WITH filled AS (
    SELECT id,
        coalesce(COLUMNS('^(table|column)_(name|comment)$|^(data_type|sample_value|business_context)$'), ''),
        list_transform([nullable, is_primary_key, is_unique], lambda flag: CASE
            WHEN list_contains(['true', '1', 'yes', 'y', '是'], lower(trim(flag, ${space}))) THEN true
            WHEN list_contains(['false', '0', 'no', 'n', '否'], lower(trim(flag, ${space}))) THEN false
        END) AS flags,
        trim(coalesce(sample_values, ''), ${space}) AS body
    FROM exported
), listed AS (
    SELECT *, list_filter(CASE
        WHEN body = '' THEN [trim(sample_value, ${space})]
        WHEN body LIKE '[%' AND ${body_is_strict_json} THEN try(body ->> '$[*]')
        ELSE list_transform(
            string_split(body, coalesce(
                list_filter(['||', '|', ';', '；'], lambda mark: contains(body, mark))[1], '|')),
            lambda piece: trim(piece, ${space}))
    END, lambda piece: piece <> '') AS pieces
    FROM filled
), joined AS (
    SELECT * EXCLUDE (flags, body, pieces),
        if(pieces = [] AND sample_value <> '', [sample_value], pieces) AS samples,
        flags[1] AS nullable, flags[2] AS is_primary_key, flags[3] AS is_unique,
        concat_ws(' ', table_name, table_comment, column_name, column_comment, data_type,
            business_context) AS metadata_text,
        array_to_string([metadata_text] || samples, ' ') AS text
    FROM listed
)
SELECT * EXCLUDE (text), ${formats_in_text} AS matched_patterns,
    [lower(array_to_string([metadata_text, sample_value] || samples, ' '))] AS haystacks
FROM joined
