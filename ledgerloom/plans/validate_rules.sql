-- One row per rule and problem found in the rule table.
WITH r AS (
    SELECT *,
        (pattern IS NULL AND sign IS NULL AND (excludes IS NULL OR len(excludes) = 0) AND bank_category IS NULL) AS no_condition,
        (coalesce(pattern = '' OR contains(pattern, '_') OR contains(pattern, '\') OR contains(substr(pattern, 2, greatest(length(pattern) - 2, 0)), '%'), false)
         OR coalesce(len(list_filter(excludes, lambda e: e = '' OR contains(e, '_') OR contains(e, '\') OR contains(substr(e, 2, greatest(length(e) - 2, 0)), '%'))) > 0, false)) AS bad_pattern,
        (sign IS NOT NULL AND sign NOT IN (1, -1)) AS bad_sign,
        (count(*) OVER (PARTITION BY pack, priority) > 1) AS duplicate_priority,
        (pattern IS NOT NULL AND EXISTS (
            SELECT 1 FROM category_rules e WHERE e.pack = c.pack AND e.priority < c.priority
              AND upper(e.pattern) = upper(c.pattern) AND e.sign IS NOT DISTINCT FROM c.sign
              AND e.excludes IS NOT DISTINCT FROM c.excludes AND e.bank_category IS NOT DISTINCT FROM c.bank_category)) AS repeated_pattern,
        (label IS NULL OR trim(label) = '') AS null_label
    FROM category_rules c
)
SELECT rule_id, pack, 'no_condition' AS reason FROM r WHERE no_condition
UNION ALL SELECT rule_id, pack, 'bad_pattern' FROM r WHERE bad_pattern
UNION ALL SELECT rule_id, pack, 'bad_sign' FROM r WHERE bad_sign
UNION ALL SELECT rule_id, pack, 'duplicate_priority' FROM r WHERE duplicate_priority
UNION ALL SELECT rule_id, pack, 'repeated_pattern' FROM r WHERE repeated_pattern
UNION ALL SELECT rule_id, pack, 'null_label' FROM r WHERE null_label
