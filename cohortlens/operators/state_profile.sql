WITH facts AS (
    SELECT state, gender, year, name, count
    FROM name_counts
    WHERE state IS NOT NULL AND gender IS NOT NULL AND year IS NOT NULL
      AND name IS NOT NULL AND count IS NOT NULL AND count >= 0
),
yearly AS (
    SELECT name, state, year, sum(count) AS births FROM facts GROUP BY name, state, year
),
peaks AS (
    SELECT name, state, year AS peak_year,
           row_number() OVER (PARTITION BY name, state ORDER BY births DESC, year ASC) AS pick
    FROM yearly
),
per_state AS (
    SELECT name, state, sum(births) AS births, min(year) AS first_year
    FROM yearly GROUP BY name, state
),
named AS (
    SELECT *, sum(births) OVER (PARTITION BY name) AS name_births FROM per_state
)
SELECT n.name, n.state, n.births,
       CASE WHEN n.name_births = 0 THEN NULL
            ELSE CAST(n.births AS DOUBLE) / CAST(n.name_births AS DOUBLE) * 100.0 END AS share,
       n.first_year, p.peak_year
FROM named n JOIN peaks p ON p.name = n.name AND p.state = n.state AND p.pick = 1
