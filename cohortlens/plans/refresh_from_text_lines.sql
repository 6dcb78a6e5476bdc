WITH RECURSIVE lines AS (
    SELECT line_id, path, line_no,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
    FROM state_text_lines
    WHERE lower(path) LIKE '%.txt'
),
split AS (
    SELECT *, string_split(line, ',') AS parts FROM lines WHERE line <> ''
),
facts AS (
    SELECT parts[1] AS state, parts[2] AS gender, TRY_CAST(parts[3] AS INTEGER) AS year,
           parts[4] AS name, TRY_CAST(parts[5] AS BIGINT) AS count
    FROM split
    WHERE len(parts) = 5 AND parts[1] <> '' AND parts[2] <> '' AND parts[4] <> ''
      AND regexp_full_match(parts[3], '[0-9]+') AND regexp_full_match(parts[5], '[0-9]+')
      AND TRY_CAST(parts[3] AS INTEGER) IS NOT NULL AND TRY_CAST(parts[5] AS BIGINT) IS NOT NULL
),
vocabulary AS (SELECT DISTINCT name FROM facts WHERE length(name) > 0),
positions AS (
    SELECT name, unnest(range(1, length(name) + 1)) AS pos FROM vocabulary
),
tags AS (
    SELECT name, substr(name, pos, 1) AS ch,
           row_number() OVER (PARTITION BY name, substr(name, pos, 1) ORDER BY pos) AS occ
    FROM positions
),
overlap AS (
    SELECT c.name AS candidate, q.name AS query, count(*) AS common
    FROM tags c JOIN tags q ON c.ch = q.ch AND c.occ = q.occ AND c.name <> q.name
    GROUP BY c.name, q.name
),
pairs AS (
    SELECT candidate, query FROM overlap
    WHERE CAST(2 * common AS DOUBLE) / CAST(length(candidate) + length(query) AS DOUBLE) >= 0.65
),
fragments(query, candidate, a, b, matched) AS (
    SELECT query, candidate, candidate, query, 0 FROM pairs
    UNION ALL
    SELECT query, candidate, part.a, part.b, part.matched
    FROM (
        SELECT query, candidate, a, b, best, instr(b, substr(a, best.i, best.l)) AS j
        FROM (
            SELECT query, candidate, a, b,
                   list_sort(list_transform(
                       list_filter(
                           flatten(list_transform(range(1, length(a) + 1),
                               lambda i: list_transform(range(1, length(a) - i + 2), lambda l: {'i': i, 'l': l}))),
                           lambda x: contains(b, substr(a, x.i, x.l))),
                       lambda x: {'neg': -x.l, 'i': x.i, 'l': x.l}))[1] AS best
            FROM fragments
            WHERE length(a) > 0 AND length(b) > 0
        )
        WHERE best IS NOT NULL
    ), unnest([
        {'a': substr(a, 1, best.i - 1), 'b': substr(b, 1, j - 1), 'matched': best.l},
        {'a': substr(a, best.i + best.l), 'b': substr(b, j + best.l), 'matched': 0}
    ]) AS t(part)
),
scores AS (
    SELECT query, candidate,
           CAST(2 * sum(matched) AS DOUBLE) / CAST(length(candidate) + length(query) AS DOUBLE) AS score
    FROM fragments
    GROUP BY query, candidate
),
matches AS (
    SELECT query AS name, candidate, score FROM scores WHERE score >= 0.65
),
closest AS (
    SELECT name, candidate, score, pos FROM (
        SELECT name, candidate, score,
               CAST(row_number() OVER (PARTITION BY name ORDER BY score DESC, candidate DESC) AS INTEGER) AS pos
        FROM matches
    ) WHERE pos <= 24
),
totals AS (SELECT name, sum(count) AS overall_count FROM facts GROUP BY name),
popular AS (
    SELECT name, candidate, pos, overall_count FROM (
        SELECT c.name, c.candidate, t.overall_count,
               CAST(row_number() OVER (PARTITION BY c.name ORDER BY t.overall_count DESC, c.pos ASC) AS INTEGER) AS pos
        FROM closest c JOIN totals t ON t.name = c.candidate
    ) WHERE pos <= 3
),
similar_text AS (
    SELECT name,
           CASE len(l)
               WHEN 1 THEN l[1]
               WHEN 2 THEN l[1] || ' and ' || l[2]
               ELSE l[1] || ', ' || l[2] || ', and ' || l[3]
           END AS similar_names
    FROM (SELECT name, list(candidate ORDER BY pos) AS l FROM popular GROUP BY name)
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
SELECT m.name,
       CAST(trunc(2025 - m.average_year) AS BIGINT) AS average_age,
       CAST(trunc(m.average_year) AS BIGINT) AS average_year,
       CAST(m.final_year AS BIGINT) AS final_year,
       CAST(m.first_year AS BIGINT) AS first_year,
       CAST(coalesce(m.latest_change, 0) AS BIGINT) AS latest_change,
       CAST(m.y0 AS BIGINT) AS latest_count,
       CAST(coalesce(rank_latest_female.r, (SELECT max(r) FROM rank_latest_female) + 1, 0) AS BIGINT) AS latest_female_rank,
       CAST(coalesce(rank_latest_male.r, (SELECT max(r) FROM rank_latest_male) + 1, 0) AS BIGINT) AS latest_male_rank,
       CAST(trunc(coalesce(m.latest_percent_change, 0)) AS BIGINT) AS latest_percent_change,
       CAST(trunc(2025 - m.median_year) AS BIGINT) AS median_age,
       CAST(m.overall_count AS BIGINT) AS overall_count,
       CAST(coalesce(rank_overall_female.r, (SELECT max(r) FROM rank_overall_female) + 1, 0) AS BIGINT) AS overall_female_rank,
       CAST(coalesce(rank_overall_male.r, (SELECT max(r) FROM rank_overall_male) + 1, 0) AS BIGINT) AS overall_male_rank,
       CASE
           WHEN m.peak_year BETWEEN 1884 AND 1901 THEN 'Lost Gen'
           WHEN m.peak_year BETWEEN 1902 AND 1927 THEN 'G.I. Gen'
           WHEN m.peak_year BETWEEN 1928 AND 1945 THEN 'Silent Gen'
           WHEN m.peak_year BETWEEN 1946 AND 1964 THEN 'Boomer'
           WHEN m.peak_year BETWEEN 1965 AND 1980 THEN 'Gen X'
           WHEN m.peak_year BETWEEN 1981 AND 1997 THEN 'Millennial'
           WHEN m.peak_year BETWEEN 1998 AND 2012 THEN 'Gen Z'
           WHEN m.peak_year BETWEEN 2013 AND 2025 THEN 'Gen A'
       END AS peak_generation,
       CAST(m.peak_year AS BIGINT) AS peak_year,
       CAST(100 - CAST(trunc(coalesce(m.percent_male, 0)) AS BIGINT) AS BIGINT) AS percent_female,
       CAST(trunc(coalesce(m.percent_male, 0)) AS BIGINT) AS percent_male,
       CAST(trunc(coalesce(m.recent_trend, 0)) AS BIGINT) AS recent_trend,
       coalesce(s.similar_names, '') AS similar_names,
       CAST(length(m.name) AS BIGINT) AS text_length,
       m.top_gender,
       m.top_state,
       CAST(coalesce(rank_trending_female.r, (SELECT max(r) FROM rank_trending_female) + 1, 0) AS BIGINT) AS trending_female_rank,
       CAST(coalesce(rank_trending_male.r, (SELECT max(r) FROM rank_trending_male) + 1, 0) AS BIGINT) AS trending_male_rank,
       false AS favorite
FROM metrics m
LEFT JOIN similar_text s ON s.name = m.name
LEFT JOIN rank_latest_female ON rank_latest_female.name = m.name
LEFT JOIN rank_latest_male ON rank_latest_male.name = m.name
LEFT JOIN rank_overall_female ON rank_overall_female.name = m.name
LEFT JOIN rank_overall_male ON rank_overall_male.name = m.name
LEFT JOIN rank_trending_female ON rank_trending_female.name = m.name
LEFT JOIN rank_trending_male ON rank_trending_male.name = m.name
