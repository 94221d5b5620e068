-- Row count and the number of rows filling each contact field (not NULL, not blank).
SELECT count(*) AS rows,
       count(*) FILTER (WHERE trim(regexp_replace(first_name, '\s', ' ', 'g')) <> '') AS first_name_filled,
       count(*) FILTER (WHERE trim(regexp_replace(last_name, '\s', ' ', 'g')) <> '') AS last_name_filled,
       count(*) FILTER (WHERE trim(regexp_replace(email, '\s', ' ', 'g')) <> '') AS email_filled,
       count(*) FILTER (WHERE trim(regexp_replace(phone1, '\s', ' ', 'g')) <> '') AS phone1_filled,
       count(*) FILTER (WHERE trim(regexp_replace(zip, '\s', ' ', 'g')) <> '') AS zip_filled,
       (first_name_filled = rows AND last_name_filled = rows AND email_filled = rows
        AND phone1_filled = rows AND zip_filled = rows) AS complete
FROM roster_people
