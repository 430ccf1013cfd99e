-- Stored summaries of 2026-03-10.
SELECT * FROM daily_summaries WHERE summary_date = DATE '2026-03-10'
