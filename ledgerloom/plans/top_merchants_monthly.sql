-- Each month's ten normalised descriptions with the most spending.
WITH src AS (
    SELECT CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, upper(trim(regexp_replace(description, '\s+', ' ', 'g'))) AS norm_description, amt
    FROM (SELECT dwh_insert_date, account_id, date, description, TRY_CAST(regexp_replace(amount, '[,\s]', '', 'g') AS DECIMAL(18,2)) AS amt, CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN CAST(try_strptime(date, '%m/%d/%Y') AS DATE) END AS d FROM raw_postings) WHERE d IS NOT NULL AND description IS NOT NULL AND amt < 0
),
agg AS (SELECT year, month, norm_description, CAST(-sum(amt) AS DECIMAL(28,2)) AS spend, count(*) AS rows FROM src GROUP BY 1, 2, 3),
ranked AS (SELECT *, CAST(row_number() OVER (PARTITION BY year, month ORDER BY spend DESC, norm_description) AS INTEGER) AS rank FROM agg)
SELECT year, month, rank, norm_description, spend, rows FROM ranked WHERE rank <= 10
