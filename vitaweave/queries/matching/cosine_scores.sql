-- uses: per_cv_fit, term_counts, readable_cvs
-- Every pair of CV and posting under the CV's own model.
WITH cv_lengths AS (
    SELECT cv_id, sqrt(sum((cv_count * idf) ** 2)) AS cv_length FROM per_cv_fit GROUP BY cv_id
), products AS (
    SELECT cv_id, row_pos, sum(cv_count * term_count * idf * idf) AS product,
           cv_length * sqrt(sum((term_count * idf) ** 2)) AS lengths
    FROM per_cv_fit JOIN term_counts USING (term) JOIN cv_lengths USING (cv_id)
    GROUP BY cv_id, row_pos, cv_length
)
SELECT cv_id, row_pos, lengths, if(lengths > 0, product / lengths, 0) AS score
FROM (SELECT cv_id, row_pos FROM readable_cvs, job_postings) LEFT JOIN products USING (cv_id, row_pos)
