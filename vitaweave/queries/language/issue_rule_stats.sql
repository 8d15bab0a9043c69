-- uses: triaged_findings
WITH findings AS (
    SELECT coalesce(rule_id, '<rule>') AS rule_id, cv_id, term, verdict FROM triaged_findings
), commonest AS (
    SELECT rule_id, term AS top_snippet FROM findings WHERE verdict = 'error' GROUP BY rule_id, term
    QUALIFY row_number() OVER (PARTITION BY rule_id ORDER BY count(*) DESC, term) = 1
)
SELECT rule_id,
       count(*) FILTER (verdict = 'cosmetic') AS cosmetic,
       count(*) FILTER (verdict = 'allowed') AS allowed,
       count(*) FILTER (verdict = 'error') AS errors,
       count(DISTINCT cv_id) FILTER (verdict = 'error') AS cvs_with_errors,
       top_snippet
FROM findings LEFT JOIN commonest USING (rule_id)
GROUP BY rule_id, top_snippet
