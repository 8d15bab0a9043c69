-- uses: application_scores, quality_score
SELECT job_id, cv_id,
       row_number() OVER (PARTITION BY job_id ORDER BY round(score, 9) DESC, overall DESC, cv_id DESC) AS applicant_rank,
       count(*) OVER (PARTITION BY job_id) AS applicants,
       score, overall
FROM application_scores JOIN quality_score USING (cv_id)
