-- Per page and first name, the last block carrying it, with the greeting text.
WITH f AS (SELECT page_id, position, split_part(split_part(text, chr(10), 1), ' ', 1) AS first_name FROM greeting_blocks)
SELECT page_id, first_name, max(position) AS position, replace('Happy Birthday {name}!', '{name}', first_name) AS message
FROM f WHERE first_name IS NOT NULL AND first_name <> '' GROUP BY page_id, first_name
