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
SELECT name,
       CASE
           WHEN peak_year BETWEEN 1884 AND 1901 THEN 'Lost Gen'
           WHEN peak_year BETWEEN 1902 AND 1927 THEN 'G.I. Gen'
           WHEN peak_year BETWEEN 1928 AND 1945 THEN 'Silent Gen'
           WHEN peak_year BETWEEN 1946 AND 1964 THEN 'Boomer'
           WHEN peak_year BETWEEN 1965 AND 1980 THEN 'Gen X'
           WHEN peak_year BETWEEN 1981 AND 1997 THEN 'Millennial'
           WHEN peak_year BETWEEN 1998 AND 2012 THEN 'Gen Z'
           WHEN peak_year BETWEEN 2013 AND 2025 THEN 'Gen A'
       END AS peak_generation
FROM peaks
WHERE pick = 1
