-- uses: term_counts, job_skill_sets, job_requirements
WITH checked AS (
    SELECT row_pos, job_id, [
        CASE WHEN job_id IS NULL THEN 'missing_id' END,
        CASE WHEN EXISTS (FROM job_postings q WHERE q.job_id = p.job_id AND q.row_pos > p.row_pos) THEN 'superseded' END,
        CASE WHEN title IS NULL OR regexp_full_match(title, '[\t-\r\x85\pZ]*') THEN 'missing_title' END,
        CASE WHEN row_pos NOT IN (SELECT row_pos FROM term_counts) THEN 'no_terms' END,
        CASE WHEN row_pos NOT IN (SELECT row_pos FROM job_skill_sets) THEN 'no_skills' END,
        CASE WHEN experience IS NOT NULL AND min_years IS NULL THEN 'bad_experience' END,
        CASE WHEN salary != '0-0' AND salary_low IS NULL THEN 'bad_salary' END
    ] AS problems
    FROM job_postings p JOIN job_requirements USING (row_pos)
)
FROM (SELECT row_pos, unnest(problems) AS problem, job_id FROM checked) WHERE problem IS NOT NULL
