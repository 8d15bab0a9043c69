-- uses: quality_score_from_text, cv_field_extract, cv_sections, cv_language_detect
WITH judged AS (
    SELECT cv_id, error_count, language_score, presentation_score, list_filter([
        if(email IS NOT NULL, '', 'email'),
        if(degree IS NOT NULL OR education_lines > 0, '', 'education'),
        if(years > 0 OR experience_lines > 0, '', 'experience'),
        if(cv_id IN (SELECT cv_id FROM cv_sections WHERE section = 'skills' AND line_count > 0), '', 'skills')
    ], lambda name: name != '') AS absent
    FROM quality_score_from_text LEFT JOIN cv_field_extract USING (cv_id)
)
SELECT cv_id, coalesce(array_to_string(absent, ', '), '') AS missing_sections,
       (100 - 25 * len(absent))::DOUBLE AS structure_score, error_count, language_score, presentation_score,
       printf('%.1f', structure_score * 0.5 + language_score * 0.4 + presentation_score * 0.1)::DOUBLE AS overall,
       CASE WHEN checked_words IS NULL THEN 'unreadable' WHEN checked_words = 0 THEN 'no_words'
            WHEN lang IS NULL THEN 'no_lexicon' ELSE 'checked' END AS spelling
FROM judged LEFT JOIN cv_language_detect USING (cv_id)
