-- uses: job_skill_sets, readable_cvs
WITH known AS (
    SELECT DISTINCT skill,
           [rtrim(t, '.') FOR t IN regexp_extract_all(skill, '[\pL\pN+#.]+') IF rtrim(t, '.') != ''] AS wanted
    FROM job_skill_sets
), texts AS (
    SELECT cv_id, [rtrim(t, '.') FOR t IN regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[\pL\pN+#.]+')
                   IF rtrim(t, '.') != ''] AS tokens
    FROM readable_cvs
), starts AS (
    SELECT cv_id, skill, place - step AS start
    FROM (SELECT cv_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place FROM texts)
    JOIN (SELECT skill, len(wanted) AS n, unnest(wanted) AS token, generate_subscripts(wanted, 1) AS step FROM known)
         USING (token)
    GROUP BY cv_id, skill, start, n
    HAVING count(*) = n
)
SELECT cv_id, skill, count(*) AS mentions FROM starts GROUP BY ALL
