WITH lines AS (
    SELECT line_id, path, line_no,
           CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END AS line
    FROM state_text_lines
    WHERE lower(path) LIKE '%.txt'
),
split AS (
    SELECT *, string_split(line, ',') AS parts FROM lines WHERE line <> ''
),
checked AS (
    SELECT *,
           CASE
               WHEN len(parts) <> 5 THEN 'field_count'
               WHEN parts[1] = '' THEN 'empty_state'
               WHEN parts[2] = '' THEN 'empty_gender'
               WHEN NOT regexp_full_match(parts[3], '[0-9]+') THEN 'bad_year'
               WHEN parts[4] = '' THEN 'empty_name'
               WHEN NOT regexp_full_match(parts[5], '[0-9]+') THEN 'bad_count'
               WHEN TRY_CAST(parts[3] AS INTEGER) IS NULL THEN 'year_out_of_range'
               WHEN TRY_CAST(parts[5] AS BIGINT) IS NULL THEN 'count_out_of_range'
           END AS reason
    FROM split
)
SELECT line_id, path, line_no,
       parts[1] AS state, parts[2] AS gender, TRY_CAST(parts[3] AS INTEGER) AS year,
       parts[4] AS name, TRY_CAST(parts[5] AS BIGINT) AS count
FROM checked
WHERE reason IS NULL
