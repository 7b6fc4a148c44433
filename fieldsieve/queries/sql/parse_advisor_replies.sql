WITH parsed AS ${parsed_replies}
SELECT reply_id, parsed.field_id, parsed.status, ok.level, ok.level_name, ok.reason, ok.confidence,
    ok.controls, ok.requires_review
FROM parsed LEFT JOIN (FROM parsed WHERE status = 'ok') ok USING (reply_id)
