WITH cells AS (
    SELECT row_pos, regexp_replace(required_skills, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS cell,
           $$(?s:'(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|[0-9]+)$$ AS item,
           '[\t-\r\x85\pZ]*' AS gap
    FROM job_postings
), classified AS (
    SELECT *, regexp_full_match(cell, format('\[{1}(?:{0}{1}(?:,{1}{0}{1})*(?:,{1})?)?\]', item, gap)) AS is_literal
    FROM cells
), cut AS (
    SELECT row_pos, is_literal,
           CASE WHEN is_literal
                THEN [if(x[1] IN ('''', '"'), regexp_replace(x[2:-2], $$\\(['"\\])$$, '\1', 'g'), x)
                      FOR x IN regexp_extract_all(cell, item)]
                ELSE regexp_split_to_array(cell, '[;,]') END AS items
    FROM classified
), items AS (
    SELECT row_pos, is_literal, generate_subscripts(items, 1) AS place,
           lower(replace(regexp_replace(unnest(items), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 'İ', 'i' || chr(775))) AS skill
    FROM cut
)
SELECT row_pos, (row_number() OVER (PARTITION BY row_pos ORDER BY place) - 1)::INT AS item_no, skill
FROM items
WHERE is_literal OR skill != ''
