-- The five contact fields of every person, unchanged.
SELECT first_name, last_name, email, phone1, zip FROM roster_people
