-- The part before the first space of the first line of each name block.
SELECT page_id, position, split_part(split_part(text, chr(10), 1), ' ', 1) AS first_name FROM greeting_blocks
