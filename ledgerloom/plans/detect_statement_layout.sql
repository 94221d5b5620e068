-- Each file's layout from its header lines, and its number of non-blank data lines.
WITH l AS (
    SELECT file_id, file_name, body,
           list_transform(string_split(regexp_replace(coalesce(body, ''), '^' || chr(65279), ''), chr(10)),
                          lambda x: regexp_replace(x, chr(13) || '$', '')) AS lines
    FROM statement_files
),
k AS (
    SELECT *, CASE
        WHEN lines[1] = 'Transaction Date,Post Date,Description,Category,Type,Amount,Memo' THEN 'card'
        WHEN lines[1] = 'Details,Posting Date,Description,Amount,Type,Balance,Check or Slip #' THEN 'checking'
        WHEN lines[1] = 'Description,,Summary Amt.' AND lines[7] = 'Date,Description,Amount,Running Bal.' THEN 'preamble'
        WHEN body IS NULL OR regexp_replace(body, '[\s' || chr(65279) || ']', '', 'g') = '' THEN 'empty'
        ELSE 'unknown' END AS layout
    FROM l
)
SELECT file_id, file_name, layout,
       CAST(CASE WHEN layout IN ('card', 'checking', 'preamble') THEN
           len(list_filter(lines[(CASE WHEN layout = 'preamble' THEN 8 ELSE 2 END):], lambda x: trim(regexp_replace(x, '\s', ' ', 'g')) <> ''))
       ELSE 0 END AS BIGINT) AS data_lines
FROM k
