-- Drivers of tenant 102, active or not.
SELECT * FROM drivers WHERE user_id = 102
