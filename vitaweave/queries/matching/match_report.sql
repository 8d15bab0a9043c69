-- uses: cosine_scores, job_requirements, job_skill_sets, cv_field_extract, cv_work_history
WITH ranked AS (
    SELECT *, row_number() OVER (PARTITION BY cv_id ORDER BY round(score * factor, 9) DESC, row_pos DESC) AS place
    FROM (
        SELECT cv_id, row_pos, score, skills, coalesce(years, worked_years) AS cv_years,
               coalesce(least((cv_years + 1) / (min_years + 1), 1), 1) AS factor
        FROM cosine_scores
        JOIN job_requirements USING (row_pos) JOIN cv_field_extract USING (cv_id) JOIN cv_work_history USING (cv_id)
    )
    QUALIFY place <= 5
), asked AS (
    SELECT row_pos, list(skill ORDER BY skill) AS listed FROM job_skill_sets GROUP BY row_pos
)
SELECT cv_id, place::INT AS match_rank, row_pos, job_id, title, score AS similarity, cv_years, factor,
       score * factor AS score, skills AS cv_skills, coalesce(listed, []) AS required,
       [s FOR s IN required IF s IN skills] AS "matched", [s FOR s IN required IF s NOT IN skills] AS missing,
       len("matched") / len(listed) AS skill_share
FROM ranked JOIN job_postings USING (row_pos) LEFT JOIN asked USING (row_pos)
