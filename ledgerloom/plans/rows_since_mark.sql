-- Stored raw rows loaded strictly after the curated high-water mark.
WITH m AS (
    SELECT coalesce(max(TRY_CAST(dwh_insert_date AS TIMESTAMP)) FILTER (
               WHERE regexp_full_match(dwh_insert_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')),
           TIMESTAMP '1970-01-01 00:00:00') AS mark
    FROM ledger_entries
)
SELECT r.dwh_insert_date, r.date, r.description, r.amount, r.account_id FROM raw_postings r, m WHERE r.dwh_insert_date > m.mark
