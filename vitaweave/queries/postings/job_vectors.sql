-- uses: term_counts, job_vocabulary
SELECT row_pos, term, term_count,
       term_count * idf / sqrt(sum((term_count * idf) ** 2) OVER (PARTITION BY row_pos)) AS weight
FROM term_counts JOIN job_vocabulary USING (term)
