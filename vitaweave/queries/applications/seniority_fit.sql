-- uses: application_scores, job_requirements, cv_field_extract, cv_work_history
WITH levelled AS (
    SELECT row_pos, min_years,
           nullif(lower(regexp_replace(profile_level, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS level
    FROM job_postings JOIN job_requirements USING (row_pos)
), usual AS (
    SELECT level, median(min_years) AS usual_years FROM levelled GROUP BY level
)
SELECT cv_id, job_id, row_pos, s.score AS similarity, coalesce(years, worked_years)::DOUBLE AS cv_years,
       coalesce(min_years, usual_years)::DOUBLE AS needed_years,
       CASE WHEN min_years IS NOT NULL THEN 'stated' WHEN usual_years IS NOT NULL THEN 'level' ELSE 'unknown' END
           AS years_source,
       coalesce(least((cv_years + 1) / (needed_years + 1), 1), 1) AS factor, s.score * factor AS score
FROM application_scores s
JOIN levelled USING (row_pos) LEFT JOIN usual USING (level)
JOIN cv_field_extract USING (cv_id) JOIN cv_work_history USING (cv_id)
