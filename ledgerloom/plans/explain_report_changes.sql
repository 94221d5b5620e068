-- Monthly totals by category as reported on 1 July 2023 and now, by the monthly rules of then and now, and what changed them.
WITH src AS (
    SELECT description, dwh_insert_date <= TIMESTAMP '2023-07-01' AS early, TRY_CAST(regexp_replace(amount, '[,\s]', '', 'g') AS DECIMAL(18,2)) AS amt,
        CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS d
    FROM raw_postings
),
kept AS (SELECT * FROM src WHERE amt IS NOT NULL AND d < DATE '2023-07-01'),
versions AS (
    SELECT DISTINCT * FROM rule_pack_versions WHERE pack = 'monthly'
),
packs AS (
    SELECT 'was' AS side, * FROM versions WHERE valid_from = (SELECT max(valid_from) FROM versions WHERE valid_from <= TIMESTAMP '2023-07-01')
    UNION ALL SELECT 'now', * FROM versions WHERE valid_from = (SELECT max(valid_from) FROM versions)
),
keys AS (SELECT DISTINCT description, sign(amt) AS s FROM kept),
hits AS (
    SELECT k.description, k.s, r.side, arg_min(r.label, (r.priority, r.rule_id)) AS label
    FROM keys k JOIN packs r ON
        (r.pattern IS NULL OR upper(k.description) LIKE upper(r.pattern))
        AND (r.sign IS NULL OR (r.sign = 1 AND k.s = 1) OR (r.sign = -1 AND k.s = -1))
        AND (r.excludes IS NULL OR len(r.excludes) = 0 OR (k.description IS NOT NULL
             AND len(list_filter(r.excludes, lambda e: upper(k.description) LIKE upper(e))) = 0))
        AND r.bank_category IS NULL
    GROUP BY ALL
),
labelled AS (
    SELECT k.*, coalesce(a.label, 'UNCLASSIFIED') AS was, coalesce(b.label, 'UNCLASSIFIED') AS now
    FROM kept k
    LEFT JOIN hits a ON a.side = 'was' AND k.description IS NOT DISTINCT FROM a.description AND sign(k.amt) = a.s
    LEFT JOIN hits b ON b.side = 'now' AND k.description IS NOT DISTINCT FROM b.description AND sign(k.amt) = b.s
),
parts AS (
    SELECT d, was AS category, amt AS reported, 0 AS later, -amt AS moved, 0 AS current FROM labelled WHERE early
    UNION ALL SELECT d, now, 0, 0, amt, amt FROM labelled WHERE early
    UNION ALL SELECT d, now, 0, amt, 0, amt FROM labelled WHERE NOT early
)
SELECT year(d)::INTEGER, month(d)::INTEGER, category, sum(reported), sum(later), sum(moved), sum(current)
FROM parts WHERE category <> 'TRANSFER_TO_EXTERNAL_ACCOUNT' GROUP BY 1, 2, 3
