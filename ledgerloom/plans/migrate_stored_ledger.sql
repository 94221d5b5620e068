-- Transactions of both stored ledgers once each, with typed values and the number of their rows in either.
WITH r AS (
    SELECT true AS is_raw, account_id, date, description, amount, NULL::VARCHAR AS category, dwh_insert_date::TIMESTAMP AS stamp FROM raw_postings
    UNION ALL
    SELECT false, account_id, date, description, amount, category,
        CASE WHEN regexp_full_match(dwh_insert_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?') THEN TRY_CAST(dwh_insert_date AS TIMESTAMP) END
    FROM ledger_entries
),
t AS (
    SELECT *, CASE WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN TRY_STRPTIME(date, '%m/%d/%Y')::DATE END AS day,
        TRY_CAST(regexp_replace(amount, '[,\s]', '', 'g') AS DECIMAL(18,2)) AS value
    FROM r WHERE trim(regexp_replace(description, '\s', ' ', 'g')) <> ''
)
SELECT account_id, day, arg_min(description, (stamp, description)), value,
    arg_min(category, (stamp, category)) FILTER (category IS NOT NULL),
    min(stamp), count(*) FILTER (is_raw), count(*) FILTER (NOT is_raw)
FROM t WHERE day IS NOT NULL AND value IS NOT NULL AND stamp IS NOT NULL
GROUP BY account_id, day, upper(description), value
