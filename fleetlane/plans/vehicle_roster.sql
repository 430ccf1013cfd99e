-- The administrator's list: every active vehicle with owner names, by owner
-- username then plate, ties by id.
SELECT v.*, u.username AS owner_username, u.full_name AS owner_full_name,
       CAST(row_number() OVER (ORDER BY u.username, v.plate, v.id) AS INTEGER) AS rank
FROM vehicles v LEFT JOIN users u ON u.id = v.user_id
WHERE v.is_active
