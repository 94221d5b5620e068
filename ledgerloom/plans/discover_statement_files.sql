-- Files picked by the file-name rule, with their bank family.
SELECT file_id, account_id, file_name, landed_at,
       CASE WHEN contains(file_name, 'chase') OR contains(file_name, 'Chase') THEN 'card_or_checking' ELSE 'preamble' END AS family
FROM statement_files
WHERE contains(file_name, 'chase') OR contains(file_name, 'Chase') OR contains(file_name, 'stmt')
