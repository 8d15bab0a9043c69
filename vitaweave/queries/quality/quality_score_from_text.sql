-- uses: cv_field_extract, spelling_issues, rule_issues, entity_terms, acronym_terms, global_terms
-- uses: cv_clean_text, presentation_score
WITH flagged AS (
    SELECT cv_id, lower(replace(word, 'İ', 'i' || chr(775))) AS term
    FROM (SELECT cv_id, word FROM spelling_issues
          UNION ALL SELECT cv_id, snippet FROM rule_issues WHERE issue_type != 'whitespace')
), own_terms AS (
    SELECT cv_id, lower(replace(term, 'İ', 'i' || chr(775))) AS term
    FROM (SELECT cv_id, term FROM entity_terms UNION SELECT cv_id, term FROM acronym_terms)
), checked AS (
    SELECT cv_id, count(term) AS error_count,
           printf('%.1f', greatest(100 - 5 * if(word_count = 0, 0, count(term) / word_count * 100), 0))::DOUBLE AS points
    FROM cv_clean_text
    LEFT JOIN (FROM flagged ANTI JOIN own_terms USING (cv_id, term) ANTI JOIN global_terms USING (term)) USING (cv_id)
    GROUP BY cv_id, word_count
), parsed AS (
    SELECT cv_id,
           if(email IS NOT NULL, 25, 0) + if(degree IS NOT NULL OR education_lines > 0, 25, 0)
           + if(years > 0 OR experience_lines > 0, 25, 0) + if(len(skills) > 0, 25, 0) AS points
    FROM cv_field_extract
)
SELECT *, printf('%.1f', structure_score * 0.5 + language_score * 0.4 + presentation_score * 0.1)::DOUBLE AS overall
FROM (
    SELECT cv_id, coalesce(parsed.points, 0)::DOUBLE AS structure_score, error_count,
           coalesce(checked.points, 0) AS language_score, coalesce(p.presentation_score, 0) AS presentation_score
    FROM cv_files
    LEFT JOIN parsed USING (cv_id)
    LEFT JOIN checked USING (cv_id)
    LEFT JOIN presentation_score p USING (cv_id)
)
