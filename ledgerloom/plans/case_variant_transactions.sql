-- Stored transactions recorded more than once in different text forms.
SELECT account_id, date, upper(trim(regexp_replace(description, '\s+', ' ', 'g'))) AS norm_description, TRY_CAST(regexp_replace(amount, '[,\s]', '', 'g') AS DECIMAL(18,2)) AS amount,
       count(DISTINCT (description, amount)) AS variants, count(*) AS rows,
       min(dwh_insert_date) AS first_loaded, max(dwh_insert_date) AS last_loaded
FROM raw_postings WHERE date IS NOT NULL AND description IS NOT NULL AND TRY_CAST(regexp_replace(amount, '[,\s]', '', 'g') AS DECIMAL(18,2)) IS NOT NULL
GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT (description, amount)) >= 2
