-- The well-formed lines that break a value rule.
-- uses: check_not_null, check_length, check_name_case, check_email, check_phone
SELECT line_id FROM check_not_null
UNION SELECT line_id FROM check_length
UNION SELECT line_id FROM check_name_case
UNION SELECT line_id FROM check_email
UNION SELECT line_id FROM check_phone
