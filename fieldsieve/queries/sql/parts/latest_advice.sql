-- The last usable reply about each field.
FROM ${parsed_replies} WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY field_id ORDER BY received_at DESC, reply_id DESC) = 1
