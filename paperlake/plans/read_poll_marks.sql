-- Largest non-null saved mark per category, with its latest save time.
SELECT category, max(high_water) AS high_water, max(saved_at) AS saved_at
FROM poll_state WHERE high_water IS NOT NULL GROUP BY category
