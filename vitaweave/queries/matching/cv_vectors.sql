-- uses: cv_term_counts, job_vocabulary
SELECT cv_id, term, term_count,
       term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY cv_id)) AS weight
FROM cv_term_counts JOIN job_vocabulary USING (term)
