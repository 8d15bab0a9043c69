-- uses: job_skill_sets, cv_skill_detect
SELECT skill, postings, companies, coalesce(cvs, 0) AS cvs, coalesce(files, 0) AS files,
       coalesce(files, 0) / postings AS files_per_posting
FROM (
    SELECT skill, count(*) AS postings, count(DISTINCT company_name) AS companies
    FROM job_skill_sets JOIN job_postings USING (row_pos) GROUP BY skill
)
LEFT JOIN (
    SELECT skill, count(*) AS cvs, count(DISTINCT file_path) AS files
    FROM cv_skill_detect JOIN cv_files USING (cv_id) GROUP BY skill
) USING (skill)
