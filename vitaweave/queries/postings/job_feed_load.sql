WITH cut AS (
    SELECT record_no, raw_record,
           regexp_full_match(raw_record || ',', '(?:(?:"(?:[^"]|"")*"|[^",][^,]*|),)+') AS well_quoted,
           [CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(raw_record || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1)] AS cells
    FROM job_feed
), judged AS (
    SELECT *,
           CASE WHEN regexp_full_match(raw_record, '[\t-\r\x85\pZ]*') THEN 'blank'
                WHEN starts_with(raw_record, 'id,title,') THEN 'header'
                WHEN NOT well_quoted THEN 'bad_quote'
                WHEN len(cells) > 13 THEN 'too_many_fields'
                WHEN NOT regexp_full_match(cells[1], '-?[0-9]+') OR try_cast(cells[1] AS BIGINT) IS NULL THEN 'bad_id'
                ELSE 'ok' END AS status
    FROM cut
), kept AS (
    SELECT record_no, status,
           [CASE WHEN status = 'ok' AND c NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None') THEN c END
            FOR c IN cells] AS f
    FROM judged
)
SELECT record_no, status, f[1]::BIGINT AS job_id, f[2] AS title, f[3] AS apply_link, f[4] AS description,
       f[5] AS company_name, f[6] AS job_location, f[7] AS experience, f[8] AS salary_unit, f[9] AS salary,
       f[10] AS job_type, f[11] AS required_skills, f[12] AS profile_level,
       CASE WHEN regexp_full_match(f[13], '-?[0-9]+') THEN try_cast(f[13] AS INT) END AS category_id
FROM kept
