-- uses: current_postings, cosine_scores, job_skill_sets, cv_skill_detect
SELECT cv_id, job_id, row_pos, score, count(d.mentions) / nullif(count(skill), 0) AS skill_share, attempts, shortlisted
FROM (
    SELECT cv_id, job_id, count(DISTINCT application_id) AS attempts, bool_or(shortlisted) AS shortlisted
    FROM applications GROUP BY ALL
)
JOIN current_postings USING (job_id)
JOIN cosine_scores USING (cv_id, row_pos)
LEFT JOIN job_skill_sets USING (row_pos)
LEFT JOIN cv_skill_detect d USING (cv_id, skill)
GROUP BY cv_id, job_id, row_pos, score, attempts, shortlisted
