WITH lines AS (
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
)
SELECT name, year, CAST(sum(count) AS BIGINT) AS count FROM facts GROUP BY name, year
