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
),
trend AS (
    SELECT name,
           (CAST(y2 + y1 + y0 AS DOUBLE) / 3.0) / (CAST(y3 + y2 + y1 AS DOUBLE) / 3.0) AS ratio
    FROM sums
    WHERE (SELECT ok FROM has_trend) AND y3 + y2 + y1 > 0
),
per_gender AS (
    SELECT name, gender, count(*) AS rows FROM facts GROUP BY name, gender
),
modal AS (
    SELECT p.name, string_agg(p.gender, ' ' ORDER BY p.gender) AS top_gender
    FROM per_gender p
    JOIN (SELECT name, max(rows) AS rows FROM per_gender GROUP BY name) b
      ON p.name = b.name AND p.rows = b.rows
    GROUP BY p.name
),
eligible AS (
    SELECT t.name, m.top_gender, (t.ratio - 1) * 100 AS recent_trend
    FROM trend t
    JOIN modal m ON m.name = t.name
    JOIN sums s ON s.name = t.name
    WHERE s.y0 > 100
)
SELECT name, recent_trend FROM eligible WHERE top_gender = 'F'
