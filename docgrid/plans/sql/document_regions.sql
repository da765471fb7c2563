-- The settings of each region of each document with a usable rule.
SELECT doc_id, region, flavor, fix_header, sanitize, target_table
FROM assign_rule JOIN load_rules USING (rule_key) WHERE area_idx = 0
