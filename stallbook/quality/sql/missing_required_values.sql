-- uses: rule_failures
FROM rule_failures WHERE rule = 'not_null'
