-- The formats in order, with their token weights and evidence labels.
FROM (VALUES
    (1, 'mobile_phone', 5, '手机号正则匹配'),
    (2, 'email', 5, '邮箱正则匹配'),
    (3, 'id_number', 6, '身份证正则匹配'),
    (4, 'bank_card', 6, '银行卡号正则匹配'),
    (5, 'ip_address', 4, 'IP地址正则匹配'),
    (6, 'url', 3, 'URL正则匹配'),
    (7, 'date', 2, '日期格式匹配'),
    (8, 'datetime', 2, '日期时间格式匹配'),
    (9, 'amount', 2, '金额数值格式'),
    (10, 'social_credit_code', 5, '统一社会信用代码正则匹配'),
    (11, 'mac_address', 4, 'MAC地址正则匹配'),
    (12, 'secret_token', 5, '密钥令牌格式特征'),
    (13, 'location', 3, '位置字段特征')
) AS formats(pattern_no, pattern_name, weight, evidence)
