-- uses: readable_cvs, raw_words, cv_sections, cv_skill_detect
WITH degrees AS (
    SELECT cv_id, arg_min(lower_word, place) AS degree
    FROM raw_words WHERE lower_word IN (SELECT entry FROM word_lists WHERE list_name = 'degree') GROUP BY cv_id
), figures AS (
    SELECT a.cv_id, max(try_cast(a.word AS INT)) AS years
    FROM raw_words a JOIN raw_words b ON a.cv_id = b.cv_id AND a.place + 1 = b.place
    WHERE regexp_full_match(a.word, '[0-9]{1,2}') AND regexp_full_match(b.gap, '\+?[\t-\r\x85\pZ]+')
      AND b.lower_word IN ('year', 'years', 'ans')
    GROUP BY a.cv_id
), lengths AS (
    SELECT cv_id,
           sum(if(section = 'education', line_count, 0))::INT AS education_lines,
           sum(if(section = 'experience', line_count, 0))::INT AS experience_lines
    FROM cv_sections GROUP BY cv_id
)
SELECT cv_id, nullif(regexp_extract(text, '[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+'), '') AS email,
       degree, years, education_lines, experience_lines, coalesce(skills, []) AS skills
FROM readable_cvs
JOIN lengths USING (cv_id)
LEFT JOIN degrees USING (cv_id)
LEFT JOIN figures USING (cv_id)
LEFT JOIN (SELECT cv_id, list(skill ORDER BY skill) AS skills FROM cv_skill_detect GROUP BY cv_id) USING (cv_id)
