-- uses: cosine_scores, job_requirements
SELECT cv_id, (row_number() OVER (PARTITION BY cv_id ORDER BY round(similarity * factor, 9) DESC, row_pos DESC))::INT
           AS match_rank,
       row_pos, similarity, factor, similarity * factor AS score
FROM (
    SELECT cv_id, row_pos, score AS similarity,
           if(years >= 0 AND min_years IS NOT NULL, least((years + 1) / (min_years + 1), 1), 1) AS factor
    FROM cosine_scores
    JOIN job_requirements USING (row_pos)
    LEFT JOIN (SELECT DISTINCT cv_id, coalesce(total_experience, experience_years) AS years FROM cv_fields) USING (cv_id)
)
QUALIFY match_rank <= 5
