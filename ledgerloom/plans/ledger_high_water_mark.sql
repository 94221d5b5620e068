-- The latest curated load stamp that parses, or 1970-01-01 when none does.
SELECT coalesce(max(TRY_CAST(dwh_insert_date AS TIMESTAMP)) FILTER (
           WHERE regexp_full_match(dwh_insert_date, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,9})?')),
       TIMESTAMP '1970-01-01 00:00:00') AS mark
FROM ledger_entries
