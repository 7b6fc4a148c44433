-- The formats in the column `text`. RE2 cannot look around, so neighbours are matched instead.
list_filter([
    if(regexp_matches(text, '(^|\P{Nd})1[3-9]\p{Nd}{9}(\P{Nd}|$)|1[3-9]\p{Nd}\*{4}\p{Nd}{4}'),
        'mobile_phone', NULL),
    if(regexp_matches(text, '[A-Za-z0-9._%+-]@[\pL\pN_.-]+\.[A-Za-z]{2}'), 'email', NULL),
    if(regexp_matches(text, '(^|\P{Nd})(\p{Nd}{17}[\p{Nd}Xx]|\p{Nd}{6}\*{8,}\p{Nd}{3,4})(\P{Nd}|$)'),
        'id_number', NULL),
    if(regexp_matches(text, '(^|\P{Nd})(\p{Nd}{13,19}|\p{Nd}{4}\*{4,}\p{Nd}{4})(\P{Nd}|$)'),
        'bank_card', NULL),
    if(regexp_matches(text, '(^|[^\pL\pN_])(\p{Nd}{1,3}\.){3}\p{Nd}{1,3}([^\pL\pN_]|$)'),
        'ip_address', NULL),
    if(regexp_matches(text, '(?i:https?://|www\.)[\pL\pN_./?=&%:-]'), 'url', NULL),
    if(regexp_matches(text, '(^|[^\pL\pN_])\p{Nd}{4}[-/年]\p{Nd}{1,2}[-/月]\p{Nd}{1,2}日?'
        || '([^\pL\pN_]|$)'), 'date', NULL),
    if(regexp_matches(text, '(^|[^\pL\pN_])\p{Nd}{4}([-/]\p{Nd}{1,2}){2}[ T]\p{Nd}{1,2}'
        || '(:\p{Nd}{2}){1,2}([^\pL\pN_]|$)'), 'datetime', NULL),
    if(regexp_matches(text, '^-?\p{Nd}+(\.\p{Nd}{1,4})?\n?$'), 'amount', NULL),
    if(regexp_matches(text, '(^|[^\pL\pN_])[0-9A-Z]{18}([^\pL\pN_]|$)'), 'social_credit_code', NULL),
    if(regexp_matches(text, '(^|[^\pL\pN_])[0-9A-Fa-f]{2}([:-][0-9A-Fa-f*]{2}){4}[:-][0-9A-Fa-f*]'
        || '([0-9A-Fa-f]([^\pL\pN_]|$)|\*[\pL\pN_])'), 'mac_address', NULL),
    if(regexp_matches(text, '(?i)(sk-|token_|eyJ|AKIA|api[_-]?key|secret|session|passwd|password)'),
        'secret_token', NULL),
    if(regexp_matches(text, '(?i)(lat|lng|gps|longitude|latitude|经度|纬度|定位|轨迹)'),
        'location', NULL)
], lambda found: found IS NOT NULL)
