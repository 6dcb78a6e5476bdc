WITH facts AS (
    SELECT state, gender, year, name, count
    FROM name_counts
    WHERE state IS NOT NULL AND gender IS NOT NULL AND year IS NOT NULL
      AND name IS NOT NULL AND count IS NOT NULL AND count >= 0
),
anchor AS (SELECT max(year) AS l FROM facts),
axis AS (SELECT DISTINCT year FROM facts),
sums AS (
    SELECT name,
           sum(CASE WHEN year = l THEN count ELSE 0 END) AS y0,
           sum(CASE WHEN year = l - 1 THEN count ELSE 0 END) AS y1,
           sum(CASE WHEN year = l - 2 THEN count ELSE 0 END) AS y2,
           sum(CASE WHEN year = l - 3 THEN count ELSE 0 END) AS y3
    FROM facts, anchor
    GROUP BY name
),
has_previous AS (
    SELECT count(*) = 1 AS ok FROM axis, anchor WHERE year = l - 1
),
has_trend AS (
    SELECT count(*) = 3 AS ok FROM axis, anchor WHERE year BETWEEN l - 3 AND l - 1
)
SELECT name, CAST(y0 - y1 AS BIGINT) AS latest_change
FROM sums
WHERE (SELECT ok FROM has_previous)
