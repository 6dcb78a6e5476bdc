WITH facts AS (
    SELECT state, gender, year, name, count
    FROM name_counts
    WHERE state IS NOT NULL AND gender IS NOT NULL AND year IS NOT NULL
      AND name IS NOT NULL AND count IS NOT NULL AND count >= 0
),
yearly AS (
    SELECT name, year, sum(count) AS total FROM facts GROUP BY name, year
),
peaks AS (
    SELECT name, year AS peak_year,
           row_number() OVER (PARTITION BY name ORDER BY total DESC, year ASC) AS pick
    FROM yearly
)
SELECT name, peak_year FROM peaks WHERE pick = 1
