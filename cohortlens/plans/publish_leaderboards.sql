WITH facts AS (
    SELECT state, gender, year, name, count
    FROM name_counts
    WHERE state IS NOT NULL AND gender IS NOT NULL AND year IS NOT NULL
      AND name IS NOT NULL AND count IS NOT NULL AND count >= 0
),
anchor AS (SELECT max(year) AS l FROM facts),
axis AS (SELECT DISTINCT year FROM facts),
has_previous AS (SELECT count(*) = 1 AS ok FROM axis, anchor WHERE year = l - 1),
has_trend AS (SELECT count(*) = 3 AS ok FROM axis, anchor WHERE year BETWEEN l - 3 AND l - 1),
base AS (
    SELECT name,
           sum(count) AS overall_count,
           min(year) AS first_year,
           max(year) AS final_year,
           avg(year) AS average_year,
           quantile_cont(year, 0.5) AS median_year,
           sum(CASE WHEN gender = 'M' THEN count END) AS male_total,
           sum(CASE WHEN gender = 'F' THEN count END) AS female_total,
           sum(CASE WHEN year = l AND gender = 'M' THEN count END) AS latest_male_total,
           sum(CASE WHEN year = l AND gender = 'F' THEN count END) AS latest_female_total,
           sum(CASE WHEN year = l THEN count ELSE 0 END) AS y0,
           sum(CASE WHEN year = l - 1 THEN count ELSE 0 END) AS y1,
           sum(CASE WHEN year = l - 2 THEN count ELSE 0 END) AS y2,
           sum(CASE WHEN year = l - 3 THEN count ELSE 0 END) AS y3
    FROM facts, anchor
    GROUP BY name
),
yearly AS (SELECT name, year, sum(count) AS total FROM facts GROUP BY name, year),
peaks AS (
    SELECT name, year AS peak_year FROM (
        SELECT name, year, row_number() OVER (PARTITION BY name ORDER BY total DESC, year ASC) AS pick
        FROM yearly
    ) WHERE pick = 1
),
gender_rows AS (SELECT name, gender AS value, count(*) AS rows FROM facts GROUP BY name, gender),
modal_gender AS (
    SELECT p.name, string_agg(p.value, ' ' ORDER BY p.value) AS top_gender
    FROM gender_rows p JOIN (SELECT name, max(rows) AS rows FROM gender_rows GROUP BY name) b
      ON p.name = b.name AND p.rows = b.rows
    GROUP BY p.name
),
state_rows AS (SELECT name, state AS value, count(*) AS rows FROM facts GROUP BY name, state),
modal_state AS (
    SELECT p.name, string_agg(p.value, ' ' ORDER BY p.value) AS top_state
    FROM state_rows p JOIN (SELECT name, max(rows) AS rows FROM state_rows GROUP BY name) b
      ON p.name = b.name AND p.rows = b.rows
    GROUP BY p.name
),
metrics AS (
    SELECT b.*, pk.peak_year, g.top_gender, s.top_state,
           CASE WHEN (SELECT ok FROM has_previous) THEN b.y0 - b.y1 END AS latest_change,
           CASE WHEN (SELECT ok FROM has_previous) AND b.y1 > 0
                THEN (CAST(b.y0 AS DOUBLE) / CAST(b.y1 AS DOUBLE) - 1) * 100 END AS latest_percent_change,
           CASE WHEN (SELECT ok FROM has_trend) AND b.y3 + b.y2 + b.y1 > 0
                THEN ((CAST(b.y2 + b.y1 + b.y0 AS DOUBLE) / 3.0) / (CAST(b.y3 + b.y2 + b.y1 AS DOUBLE) / 3.0) - 1) * 100
           END AS recent_trend,
           CAST(b.male_total AS DOUBLE) / CAST(NULLIF(b.overall_count, 0) AS DOUBLE) * 100 AS percent_male
    FROM base b
    JOIN peaks pk ON pk.name = b.name
    JOIN modal_gender g ON g.name = b.name
    JOIN modal_state s ON s.name = b.name
),
rank_overall_male AS (
    SELECT name, dense_rank() OVER (ORDER BY male_total DESC) AS r FROM metrics WHERE male_total IS NOT NULL
),
rank_overall_female AS (
    SELECT name, dense_rank() OVER (ORDER BY female_total DESC) AS r FROM metrics WHERE female_total IS NOT NULL
),
rank_latest_male AS (
    SELECT name, dense_rank() OVER (ORDER BY latest_male_total DESC) AS r
    FROM metrics WHERE latest_male_total IS NOT NULL
),
rank_latest_female AS (
    SELECT name, dense_rank() OVER (ORDER BY latest_female_total DESC) AS r
    FROM metrics WHERE latest_female_total IS NOT NULL
),
rank_trending_male AS (
    SELECT name, dense_rank() OVER (ORDER BY recent_trend DESC) AS r
    FROM metrics WHERE recent_trend IS NOT NULL AND top_gender = 'M' AND y0 > 100
),
rank_trending_female AS (
    SELECT name, dense_rank() OVER (ORDER BY recent_trend DESC) AS r
    FROM metrics WHERE recent_trend IS NOT NULL AND top_gender = 'F' AND y0 > 100
)
SELECT * FROM (SELECT 'overall_male_rank' AS board, name, CAST(r AS BIGINT) AS rank FROM rank_overall_male ORDER BY r, name LIMIT 500)
UNION ALL
SELECT * FROM (SELECT 'overall_female_rank' AS board, name, CAST(r AS BIGINT) AS rank FROM rank_overall_female ORDER BY r, name LIMIT 500)
UNION ALL
SELECT * FROM (SELECT 'latest_male_rank' AS board, name, CAST(r AS BIGINT) AS rank FROM rank_latest_male ORDER BY r, name LIMIT 500)
UNION ALL
SELECT * FROM (SELECT 'latest_female_rank' AS board, name, CAST(r AS BIGINT) AS rank FROM rank_latest_female ORDER BY r, name LIMIT 500)
UNION ALL
SELECT * FROM (SELECT 'trending_male_rank' AS board, name, CAST(r AS BIGINT) AS rank FROM rank_trending_male ORDER BY r, name LIMIT 500)
UNION ALL
SELECT * FROM (SELECT 'trending_female_rank' AS board, name, CAST(r AS BIGINT) AS rank FROM rank_trending_female ORDER BY r, name LIMIT 500)
