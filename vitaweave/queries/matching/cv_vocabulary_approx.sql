-- uses: cv_term_counts, job_vocabulary
SELECT term, sum(term_count)::BIGINT AS total, term IN (SELECT term FROM job_vocabulary) AS in_job_vocabulary
FROM cv_term_counts
GROUP BY term
ORDER BY total DESC, term
LIMIT 200
