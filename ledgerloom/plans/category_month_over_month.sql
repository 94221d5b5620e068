-- Monthly category totals (monthly pack, without transfers to outside accounts) next to the
-- previous calendar month's total of the same category, and the change.
WITH src AS (
    SELECT
        description,
        TRY_CAST(regexp_replace(amount, '[,\s]', '', 'g') AS DECIMAL(18,2)) AS amt,
        CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}')
             THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS d
    FROM raw_postings
),
rules AS (SELECT * FROM category_rules WHERE pack = 'monthly'),
keys AS (SELECT DISTINCT description, sign(amt) AS s FROM src),
hits AS (
    SELECT k.description, k.s, arg_min(r.label, r.priority) AS label
    FROM keys k JOIN rules r ON
        (r.pattern IS NULL OR upper(k.description) LIKE upper(r.pattern))
        AND (r.sign IS NULL OR (r.sign = 1 AND k.s = 1) OR (r.sign = -1 AND k.s = -1))
        AND (r.excludes IS NULL OR len(r.excludes) = 0 OR (k.description IS NOT NULL
             AND len(list_filter(r.excludes, lambda e: upper(k.description) LIKE upper(e))) = 0))
        AND r.bank_category IS NULL
    GROUP BY k.description, k.s
),
labelled AS (
    SELECT src.*, coalesce(h.label, 'UNCLASSIFIED') AS category
    FROM src LEFT JOIN hits h
      ON src.description IS NOT DISTINCT FROM h.description AND sign(src.amt) IS NOT DISTINCT FROM h.s
),
totals AS (
    SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, category,
           CAST(sum(amt) AS DECIMAL(28,2)) AS amount_sum
    FROM labelled WHERE d IS NOT NULL AND category <> 'TRANSFER_TO_EXTERNAL_ACCOUNT' GROUP BY 1, 2, 3
)
SELECT t.year, t.month, t.category, t.amount_sum, p.amount_sum AS prev_amount_sum,
       CAST(t.amount_sum - p.amount_sum AS DECIMAL(28,2)) AS change
FROM totals t LEFT JOIN totals p
  ON p.category = t.category
 AND p.year = CASE WHEN t.month = 1 THEN t.year - 1 ELSE t.year END
 AND p.month = CASE WHEN t.month = 1 THEN 12 ELSE t.month - 1 END
