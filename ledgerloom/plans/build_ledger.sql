-- Complete statement rows collapsed to one per ledger key, stamped with the latest landing time.
WITH f AS (
    SELECT file_id, account_id, file_name, landed_at, body FROM statement_files
    WHERE contains(file_name, 'chase') OR contains(file_name, 'Chase') OR contains(file_name, 'stmt')
),
l AS (
    SELECT *, list_transform(string_split(regexp_replace(coalesce(body, ''), '^' || chr(65279), ''), chr(10)),
                             lambda x: regexp_replace(x, chr(13) || '$', '')) AS lines
    FROM f
),
k AS (
    SELECT *, CASE
        WHEN lines[1] = 'Transaction Date,Post Date,Description,Category,Type,Amount,Memo' THEN 'card'
        WHEN lines[1] = 'Details,Posting Date,Description,Amount,Type,Balance,Check or Slip #' THEN 'checking'
        WHEN lines[1] = 'Description,,Summary Amt.' AND lines[7] = 'Date,Description,Amount,Running Bal.' THEN 'preamble'
        WHEN body IS NULL OR regexp_replace(body, '[\s' || chr(65279) || ']', '', 'g') = '' THEN 'empty'
        ELSE 'unknown' END AS layout
    FROM l
),
d AS (
    SELECT file_id, account_id, file_name, landed_at, layout, CAST(i AS INTEGER) AS line_no, lines[i] AS line
    FROM (SELECT *, unnest(range(CASE WHEN layout = 'preamble' THEN 8 ELSE 2 END, len(lines) + 1)) AS i
          FROM k WHERE layout IN ('card', 'checking', 'preamble'))
    WHERE trim(regexp_replace(lines[i], '\s', ' ', 'g')) <> ''
),
p AS (
    SELECT *, list_transform(regexp_extract_all(line, '(?:^|,)("(?:[^"]|"")*"|[^,]*)', 1),
        lambda x: CASE WHEN x = '' THEN NULL
                       WHEN starts_with(x, '"') AND ends_with(x, '"') AND length(x) >= 2 THEN replace(substr(x, 2, length(x) - 2), '""', '"')
                       ELSE x END) AS v
    FROM d
),
rows AS (
    SELECT file_id, account_id, file_name, landed_at, layout, line_no,
        CASE layout WHEN 'checking' THEN v[2] ELSE v[1] END AS date,
        CASE layout WHEN 'preamble' THEN v[2] ELSE v[3] END AS description,
        CASE layout WHEN 'card' THEN CASE WHEN trim(regexp_replace(coalesce(v[4], ''), '\s', ' ', 'g')) = '' THEN NULL ELSE v[4] END ELSE 'None' END AS bank_category,
        CASE layout WHEN 'card' THEN v[6] WHEN 'checking' THEN v[4] ELSE v[3] END AS amount_text,
        CASE layout WHEN 'checking' THEN v[6] WHEN 'preamble' THEN v[4] END AS balance_text
    FROM p
),
typed AS (
    SELECT *, TRY_CAST(regexp_replace(amount_text, '[,\s]', '', 'g') AS DECIMAL(18,2)) AS amount,
        CASE WHEN date IS NULL OR trim(regexp_replace(date, '\s', ' ', 'g')) = '' OR description IS NULL
                  OR trim(regexp_replace(description, '\s', ' ', 'g')) = '' THEN 'missing_field'
             WHEN amount_text IS NULL OR trim(regexp_replace(amount_text, '\s', ' ', 'g')) = '' THEN 'missing_amount'
             WHEN TRY_CAST(regexp_replace(amount_text, '[,\s]', '', 'g') AS DECIMAL(18,2)) IS NULL THEN 'bad_amount' END AS reason
    FROM rows
)
SELECT DISTINCT (SELECT max(landed_at) FROM f) AS dwh_insert_date, account_id, date, description, bank_category, amount
FROM typed WHERE reason IS NULL
