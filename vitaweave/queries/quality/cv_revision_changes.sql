-- uses: readable_cvs, cv_skill_detect, section_contents, triaged_findings, cv_clean_text
WITH items AS (
    SELECT cv_id AS version, 'skill' AS kind, '' AS rule_id, skill AS item FROM cv_skill_detect
    UNION ALL SELECT cv_id, 'section', '', section FROM section_contents WHERE present
    UNION ALL SELECT cv_id, 'error', coalesce(rule_id, '<rule>'), term FROM triaged_findings WHERE verdict = 'error'
), examined AS (
    SELECT cv_id AS version, 'skill' AS kind FROM readable_cvs
    UNION SELECT cv_id, 'section' FROM cv_fields
    UNION SELECT cv_id, 'error' FROM cv_clean_text
), pairs AS (
    SELECT cv_id, previous_cv_id, kind,
           (SELECT count(*) FROM examined e WHERE e.kind = k.kind AND version IN (cv_id, previous_cv_id)) = 2 AS known
    FROM (SELECT cv_id, lag(cv_id) OVER (PARTITION BY file_path ORDER BY uploaded_at, cv_id) AS previous_cv_id
          FROM cv_files),
         (VALUES ('skill'), ('section'), ('error')) k(kind)
    WHERE previous_cv_id IS NOT NULL
)
SELECT cv_id, previous_cv_id, kind, rule_id, item,
       count(*) FILTER (version = previous_cv_id) AS old_count, count(*) FILTER (version = cv_id) AS new_count,
       if(new_count > old_count, 'added', 'removed') AS movement
FROM (SELECT *, unnest([cv_id, previous_cv_id]) AS version FROM pairs WHERE known) JOIN items USING (version, kind)
GROUP BY cv_id, previous_cv_id, kind, rule_id, item
HAVING old_count != new_count
UNION ALL
SELECT cv_id, previous_cv_id, kind, '', '', NULL, NULL, 'unknown' FROM pairs WHERE NOT known
