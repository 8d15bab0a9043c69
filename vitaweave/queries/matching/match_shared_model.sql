-- uses: shared_model_scores
SELECT cv_id, (row_number() OVER (PARTITION BY cv_id ORDER BY round(score, 9) DESC, row_pos DESC))::INT AS match_rank,
       row_pos, job_id, score
FROM shared_model_scores
QUALIFY match_rank <= 5
