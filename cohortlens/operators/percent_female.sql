WITH facts AS (
    SELECT state, gender, year, name, count
    FROM name_counts
    WHERE state IS NOT NULL AND gender IS NOT NULL AND year IS NOT NULL
      AND name IS NOT NULL AND count IS NOT NULL AND count >= 0
),
totals AS (
    SELECT name,
           sum(CASE WHEN gender = 'M' THEN count END) AS male,
           sum(count) AS total
    FROM facts
    GROUP BY name
)
SELECT name,
       100 - CAST(trunc(coalesce(CAST(male AS DOUBLE) / CAST(NULLIF(total, 0) AS DOUBLE) * 100, 0)) AS BIGINT)
           AS percent_female
FROM totals
