-- uses: cv_vectors, job_vectors, readable_cvs
-- Every pair of CV and posting under the shared model.
SELECT cv_id, row_pos, job_id, coalesce(score, 0) AS score
FROM (SELECT cv_id, row_pos, job_id FROM readable_cvs, job_postings)
LEFT JOIN (
    SELECT cv_id, row_pos, sum(c.weight * j.weight) AS score
    FROM cv_vectors c JOIN job_vectors j USING (term) GROUP BY ALL
) USING (cv_id, row_pos)
