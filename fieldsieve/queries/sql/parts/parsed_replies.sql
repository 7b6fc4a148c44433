-- Each distinct reply with its status and, whatever that is, its members.
WITH cut AS (
    SELECT DISTINCT *, regexp_extract(reply_text, '(?s)\{.*\}') AS body FROM advisor_replies
), checked AS (SELECT *, if(${body_is_strict_json}, body, NULL)::JSON AS doc FROM cut)
SELECT reply_id, field_id, advisor, received_at,
    if(upper(doc ->> 'level') IN ('L1', 'L2', 'L3', 'L4'), upper(doc ->> 'level'), 'L2') AS level,
    coalesce(nullif(doc ->> 'level_name', ''), ${level_name}) AS level_name,
    coalesce(doc ->> 'reason', '') AS reason,
    try_cast(coalesce(doc ->> 'confidence', '0') AS DOUBLE) AS confidence,
    CASE coalesce(json_type(doc, '$.controls'), 'NULL')
        WHEN 'NULL' THEN [] WHEN 'VARCHAR' THEN [doc ->> 'controls']
        WHEN 'ARRAY' THEN if(list_has_all(['VARCHAR'], json_type(doc, '$.controls[*]')),
            doc ->> '$.controls[*]', NULL)
    END AS controls,
    coalesce((doc -> 'requires_review')::VARCHAR, 'null')
        NOT IN ('null', 'false', '0', '0.0', '""', '[]', '{}') AS requires_review,
    CASE WHEN doc IS NULL THEN 'bad_json'
        WHEN confidence IS NULL OR controls IS NULL THEN 'bad_value' ELSE 'ok' END AS status
FROM checked
