-- uses: job_skill_sets, current_postings
SELECT skill, coalesce(applied_month, 'all') AS applied_month, count(DISTINCT cv_id) AS cvs
FROM (SELECT *, strftime(make_timestamp(epoch_us(applied_at)), '%Y-%m') AS applied_month FROM applications)
JOIN current_postings USING (job_id)
JOIN job_skill_sets USING (row_pos)
GROUP BY GROUPING SETS ((skill, applied_month), (skill))
