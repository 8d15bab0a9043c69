-- uses: readable_cvs
WITH lines AS (
    SELECT cv_id, generate_subscripts(parts, 1) AS place,
           regexp_replace(unnest(parts), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS line
    FROM (SELECT cv_id, string_split(text, chr(10)) AS parts FROM readable_cvs)
), headings AS (
    SELECT entry, min(list_name)[9:] AS heading FROM word_lists WHERE starts_with(list_name, 'heading_') GROUP BY entry
), numbered AS (
    SELECT *, count(heading) OVER (PARTITION BY cv_id ORDER BY place) - 1 AS section_no
    FROM (
        SELECT cv_id, place, line, heading
        FROM lines LEFT JOIN headings ON entry = regexp_replace(lower(replace(line, 'İ', 'i' || chr(775))), ':$', '')
        UNION ALL
        SELECT cv_id, 0, '', 'top' FROM readable_cvs
    )
)
SELECT cv_id, section_no::INT AS section_no, max(heading) AS section,
       (count(*) FILTER (heading IS NULL AND line != ''))::INT AS line_count,
       coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (heading IS NULL AND line != ''), '') AS body
FROM numbered
GROUP BY cv_id, section_no
