-- Active drivers of tenant 102 by full name, ties by id.
SELECT *, CAST(row_number() OVER (ORDER BY full_name, id) AS INTEGER) AS rank
FROM drivers
WHERE user_id = 102 AND is_active
