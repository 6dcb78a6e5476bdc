WITH facts AS (
    SELECT state, gender, year, name, count
    FROM name_counts
    WHERE state IS NOT NULL AND gender IS NOT NULL AND year IS NOT NULL
      AND name IS NOT NULL AND count IS NOT NULL AND count >= 0
),
per_value AS (
    SELECT name, gender AS value, count(*) AS rows FROM facts GROUP BY name, gender
),
best AS (
    SELECT name, max(rows) AS rows FROM per_value GROUP BY name
)
SELECT p.name, string_agg(p.value, ' ' ORDER BY p.value) AS top_gender
FROM per_value p JOIN best b ON p.name = b.name AND p.rows = b.rows
GROUP BY p.name
