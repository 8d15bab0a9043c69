-- uses: match_top_jobs
SELECT p.row_pos, p.job_id, count(m.cv_id) AS times_listed, count(*) FILTER (match_rank = 1) AS times_first,
       avg(score) AS mean_score, count(a.cv_id) AS listed_and_applied
FROM job_postings p
LEFT JOIN match_top_jobs m ON m.row_pos = p.row_pos
LEFT JOIN (SELECT DISTINCT cv_id, job_id FROM applications) a ON a.cv_id = m.cv_id AND a.job_id = p.job_id
GROUP BY p.row_pos, p.job_id
