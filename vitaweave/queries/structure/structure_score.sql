-- uses: section_contents
SELECT cv_id,
       coalesce(string_agg(section, ', ' ORDER BY place) FILTER (present), '') AS present_sections,
       coalesce(string_agg(section, ', ' ORDER BY place) FILTER (NOT present), '') AS missing_sections,
       (25 * count(*) FILTER (present))::DOUBLE AS structure_score
FROM (SELECT *, list_position(['email', 'education', 'experience', 'skills'], section) AS place FROM section_contents)
GROUP BY cv_id
