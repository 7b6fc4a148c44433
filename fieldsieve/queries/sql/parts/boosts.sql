-- The keyword and format boosts of the described `fields`, in tenths.
SELECT id, label_id, coalesce(sum(tenths) FILTER (keyword IS NOT NULL), 0) AS by_keyword,
    coalesce(sum(tenths) FILTER (keyword IS NULL), 0) AS by_format
FROM (
    FROM ${keywords_found}
    UNION ALL BY NAME
    SELECT id, label_id, tenths FROM fields JOIN (VALUES
        ('mobile_phone', 'mobile_phone', 14), ('email', 'email', 14), ('id_number', 'id_number', 16),
        ('bank_card', 'bank_card', 16), ('ip_address', 'ip_address', 12),
        ('mac_address', 'device_id', 14), ('location', 'precise_location', 12),
        ('secret_token', 'auth_token', 14), ('secret_token', 'password', 6),
        ('amount', 'transaction_amount', 12)
    ) AS given(pattern_name, label_id, tenths) ON list_contains(matched_patterns, pattern_name)
)
GROUP BY ALL
