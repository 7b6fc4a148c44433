SELECT field_id, coalesce(table_name, '') AS table_name, coalesce(column_name, '') AS column_name,
    count(reply_id) AS attempt_count, last(reply_id ORDER BY received_at, reply_id) AS last_reply_id,
    last(status ORDER BY received_at, reply_id) AS last_status
FROM field_catalog LEFT JOIN ${parsed_replies} USING (field_id)
GROUP BY ALL HAVING count(*) FILTER (status = 'ok') = 0
