-- uses: match_top_jobs, cosine_scores, per_cv_fit, term_counts
SELECT cv_id, row_pos, term, cv_count, term_count AS job_count, idf,
       cv_count * term_count * idf * idf / lengths AS contribution
FROM match_top_jobs
JOIN cosine_scores USING (cv_id, row_pos)
JOIN per_cv_fit USING (cv_id)
JOIN term_counts USING (row_pos, term)
WHERE cv_count > 0
