-- Active users whose username or full name contains 'ka', ignoring case,
-- numbered by username.
SELECT *, CAST(row_number() OVER (ORDER BY username, id) AS INTEGER) AS rank
FROM users
WHERE is_active AND (lower(username) LIKE '%ka%' OR coalesce(lower(full_name) LIKE '%ka%', false))
