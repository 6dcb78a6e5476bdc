WITH facts AS (
    SELECT state, gender, year, name, count
    FROM name_counts
    WHERE state IS NOT NULL AND gender IS NOT NULL AND year IS NOT NULL
      AND name IS NOT NULL AND count IS NOT NULL AND count >= 0
),
births AS (
    SELECT year, gender, name, sum(count) AS births FROM facts GROUP BY year, gender, name
)
SELECT year, gender, name, births,
       dense_rank() OVER (PARTITION BY year, gender ORDER BY births DESC) AS rank
FROM births
