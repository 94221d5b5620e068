-- Rules that an earlier rule of the same pack always beats, by comparing every pair of rules.
WITH p AS (
    SELECT *, upper(pattern) AS up,
        CASE
            WHEN pattern IS NULL THEN NULL
            WHEN NOT contains(pattern, '%') THEN 'exact'
            WHEN pattern = '%' THEN 'contains'
            WHEN starts_with(pattern, '%') AND ends_with(pattern, '%') AND NOT contains(substr(pattern, 2, length(pattern) - 2), '%') THEN 'contains'
            WHEN starts_with(pattern, '%') AND NOT contains(substr(pattern, 2), '%') THEN 'suffix'
            WHEN ends_with(pattern, '%') AND NOT contains(substr(pattern, 1, length(pattern) - 1), '%') THEN 'prefix'
            ELSE 'other'
        END AS form
    FROM category_rules
),
q AS (
    SELECT *, CASE form
        WHEN 'exact' THEN up
        WHEN 'contains' THEN CASE WHEN up = '%' THEN '' ELSE substr(up, 2, length(up) - 2) END
        WHEN 'suffix' THEN substr(up, 2)
        WHEN 'prefix' THEN substr(up, 1, length(up) - 1)
    END AS lit FROM p
),
covers AS (
    SELECT r.rule_id, r.pack, r.priority, r.pattern, r.label, e.rule_id AS e_id, e.priority AS e_priority, e.label AS e_label
    FROM q r JOIN q e ON e.pack = r.pack AND e.priority < r.priority
    WHERE (e.sign IS NULL OR e.sign = r.sign)
      AND (e.excludes IS NULL OR len(e.excludes) = 0 OR e.excludes = r.excludes)
      AND (e.bank_category IS NULL OR e.bank_category = r.bank_category)
      AND (
            e.pattern IS NULL
         OR (r.form IN ('exact', 'contains', 'suffix', 'prefix') AND (
                (e.form = 'contains' AND contains(r.lit, e.lit))
             OR (e.form = 'suffix' AND r.form IN ('suffix', 'exact') AND ends_with(r.lit, e.lit))
             OR (e.form = 'prefix' AND r.form IN ('prefix', 'exact') AND starts_with(r.lit, e.lit))
             OR (e.form = 'exact' AND r.form = 'exact' AND r.lit = e.lit)))
      )
)
SELECT rule_id, pack, priority, pattern, label,
       arg_min(e_id, (e_priority, e_id)) AS shadowed_by,
       arg_min(e_label, (e_priority, e_id)) = label AS same_label
FROM covers GROUP BY 1, 2, 3, 4, 5
