-- uses: application_scores, quality_score
WITH measured AS (
    FROM (
        SELECT shortlisted, unnest(['score', 'skill_share', 'overall']) AS measure,
               round(unnest([score, skill_share, overall]), 9) AS value
        FROM application_scores JOIN quality_score USING (cv_id)
    )
    WHERE value IS NOT NULL
)
SELECT m.measure,
       (SELECT count(*) FROM measured WHERE measure = m.measure AND shortlisted) AS positives,
       (SELECT count(*) FROM measured WHERE measure = m.measure AND NOT shortlisted) AS negatives,
       auc
FROM (VALUES ('score'), ('skill_share'), ('overall')) AS m(measure)
LEFT JOIN (
    SELECT measure, avg((sign(p.value - n.value) + 1) / 2) AS auc
    FROM measured p JOIN measured n USING (measure)
    WHERE p.shortlisted AND NOT n.shortlisted
    GROUP BY measure
) USING (measure)
