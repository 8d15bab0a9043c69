-- uses: structure_score, language_score, presentation_score
SELECT *, printf('%.1f', structure_score * 0.5 + language_score * 0.4 + presentation_score * 0.1)::DOUBLE AS overall
FROM (
    SELECT cv_id,
           coalesce(s.structure_score, 0) AS structure_score,
           coalesce(l.language_score, 0) AS language_score,
           coalesce(p.presentation_score, 0) AS presentation_score,
           concat_ws(', ', if(s.structure_score IS NULL, 'structure', NULL),
                           if(l.language_score IS NULL, 'language', NULL),
                           if(p.presentation_score IS NULL, 'presentation', NULL)) AS failed_steps
    FROM cv_files
    LEFT JOIN structure_score s USING (cv_id)
    LEFT JOIN language_score l USING (cv_id)
    LEFT JOIN presentation_score p USING (cv_id)
)
