WITH facts AS (
    SELECT state, gender, year, name, count
    FROM name_counts
    WHERE state IS NOT NULL AND gender IS NOT NULL AND year IS NOT NULL
      AND name IS NOT NULL AND count IS NOT NULL AND count >= 0
)
SELECT CAST(max(year) AS INTEGER) AS latest_year,
       CAST(max(year) - 1 AS INTEGER) AS previous_year,
       CAST(max(year) - 3 AS INTEGER) AS trend_start_year
FROM facts
