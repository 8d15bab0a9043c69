-- uses: quality_score, structure_score, language_score, presentation_advice, match_top_jobs, match_skill_overlap
WITH weakest AS (
    FROM presentation_advice
    QUALIFY row_number() OVER (
        PARTITION BY cv_id
        ORDER BY score, list_position(['Typography', 'Layout', 'Consistency', 'PageLength', 'ATS'], dimension)) = 1
), best AS (
    FROM match_top_jobs JOIN match_skill_overlap USING (cv_id, match_rank, row_pos) WHERE match_rank = 1
)
SELECT cv_id, overall, missing_sections, error_count, dimension AS weakest_dimension, advice_text,
       row_pos AS best_row_pos, title AS best_title, best.score AS best_score, missing AS missing_skills
FROM quality_score
LEFT JOIN structure_score USING (cv_id)
LEFT JOIN language_score USING (cv_id)
LEFT JOIN weakest USING (cv_id)
LEFT JOIN best USING (cv_id)
