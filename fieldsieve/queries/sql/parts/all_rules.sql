-- Every line of the rule sheet, typed and in the order of application.
WITH filled AS (
    SELECT line_no, trim(coalesce(COLUMNS(* EXCLUDE (line_no)), ''), ${space}) FROM risk_rules
), typed AS (
    SELECT line_no, rule_id, rule_name, if(priority = '', '0', priority)::INT AS priority,
        output_category_level1, output_category_level2, minimum_level, explanation,
        regexp_extract_all(COLUMNS('keywords|regex_features|risk_tags|legal_basis|controls'),
            ${pipe_item}),
        lower(COLUMNS('enabled|review_required')) IN ('true', '1', 'yes', 'y')
    FROM filled
)
SELECT *, row_number() OVER (ORDER BY priority DESC, line_no) AS rule_order,
    if(minimum_level IN ('L1', 'L2', 'L3', 'L4'), minimum_level, NULL) AS valid_level
FROM typed
