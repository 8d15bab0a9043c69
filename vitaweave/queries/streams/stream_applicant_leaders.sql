-- uses: application_scores
SELECT job_id, (row_number() OVER (PARTITION BY job_id ORDER BY round(score, 9) DESC, cv_id DESC))::INT AS leader_rank,
       cv_id, score, count(*) OVER (PARTITION BY job_id) AS applicants
FROM application_scores
QUALIFY leader_rank <= 5
