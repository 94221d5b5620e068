-- The curated ledger without incomplete or repeated rows, values as stored.
SELECT DISTINCT dwh_insert_date, date, description, category, amount, account_id FROM ledger_entries
WHERE dwh_insert_date IS NOT NULL AND date IS NOT NULL AND description IS NOT NULL AND category IS NOT NULL AND amount IS NOT NULL
