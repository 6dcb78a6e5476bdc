WITH facts AS (
    SELECT state, gender, year, name, count
    FROM name_counts
    WHERE state IS NOT NULL AND gender IS NOT NULL AND year IS NOT NULL
      AND name IS NOT NULL AND count IS NOT NULL AND count >= 0
),
axis AS (SELECT DISTINCT year FROM facts),
names AS (SELECT DISTINCT name FROM facts),
yearly AS (SELECT name, year, sum(count) AS total FROM facts GROUP BY name, year)
SELECT n.name, a.year, CAST(coalesce(y.total, 0) AS BIGINT) AS count
FROM names n
CROSS JOIN axis a
LEFT JOIN yearly y ON y.name = n.name AND y.year = a.year
