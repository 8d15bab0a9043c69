-- uses: cosine_scores
SELECT cv_id, (row_number() OVER (PARTITION BY cv_id ORDER BY round(score, 9) DESC, row_pos DESC))::INT AS match_rank,
       row_pos, job_id, title, score
FROM cosine_scores JOIN job_postings USING (row_pos)
QUALIFY match_rank <= 5
