-- uses: job_skill_sets, job_requirements
SELECT skill, currency, coalesce(profile_level, 'unknown') AS profile_level, count(*) AS postings,
       avg((salary_low + salary_high) / 2) AS mean_pay, median((salary_low + salary_high) / 2) AS median_pay
FROM job_postings JOIN job_requirements USING (row_pos) JOIN job_skill_sets USING (row_pos)
WHERE salary_low IS NOT NULL AND currency IS NOT NULL
GROUP BY 1, 2, 3
