-- Every label of every pack, plus the default, with its broad and needs-versus-wants group.
WITH labels AS (SELECT DISTINCT label AS category FROM category_rules UNION SELECT 'UNCLASSIFIED'),
g AS (SELECT category, arg_min(target, position) AS t FROM category_rollups WHERE rollup = 'general_categories' GROUP BY 1),
n AS (SELECT category, arg_min(target, position) AS t FROM category_rollups WHERE rollup = 'needs_vs_wants' GROUP BY 1)
SELECT l.category, coalesce(g.t, l.category) AS general_categories, coalesce(n.t, l.category) AS needs_vs_wants
FROM labels l LEFT JOIN g ON g.category = l.category LEFT JOIN n ON n.category = l.category
