-- uses: shared_model_scores, readable_cvs
WITH candidates AS (
    SELECT cv_id FROM cv_files SEMI JOIN readable_cvs USING (cv_id)
    QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY uploaded_at DESC, cv_id DESC) = 1
)
SELECT row_pos,
       (row_number() OVER (PARTITION BY row_pos ORDER BY round(score, 9) DESC, cv_id DESC))::INT AS candidate_rank,
       cv_id, score
FROM shared_model_scores SEMI JOIN candidates USING (cv_id)
QUALIFY candidate_rank <= 5
