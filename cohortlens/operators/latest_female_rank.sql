WITH facts AS (
    SELECT state, gender, year, name, count
    FROM name_counts
    WHERE state IS NOT NULL AND gender IS NOT NULL AND year IS NOT NULL
      AND name IS NOT NULL AND count IS NOT NULL AND count >= 0
),
totals AS (
    SELECT name, sum(count) AS total
    FROM facts
    WHERE gender = 'F' AND year = (SELECT max(year) FROM facts)
    GROUP BY name
)
SELECT name, CAST(dense_rank() OVER (ORDER BY total DESC) AS BIGINT) AS latest_female_rank
FROM totals
