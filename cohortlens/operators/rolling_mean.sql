WITH facts AS (
    SELECT state, gender, year, name, count
    FROM name_counts
    WHERE state IS NOT NULL AND gender IS NOT NULL AND year IS NOT NULL
      AND name IS NOT NULL AND count IS NOT NULL AND count >= 0
),
recent_years AS (
    SELECT DISTINCT year FROM facts WHERE year >= (SELECT max(year) FROM facts) - 3
),
names AS (SELECT DISTINCT name FROM facts),
yearly AS (SELECT name, year, sum(count) AS total FROM facts GROUP BY name, year),
dense AS (
    SELECT n.name, t.year, coalesce(y.total, 0) AS total
    FROM names n
    CROSS JOIN recent_years t
    LEFT JOIN yearly y ON y.name = n.name AND y.year = t.year
)
SELECT name, year,
       CASE WHEN count(*) OVER w = 3 THEN CAST(sum(total) OVER w AS DOUBLE) / 3.0 END AS rolling_mean
FROM dense
WINDOW w AS (PARTITION BY name ORDER BY year ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
