-- uses: quality_score
SELECT cv_id, weighting, overall,
       rank() OVER (PARTITION BY weighting ORDER BY overall DESC) AS standing,
       CASE WHEN account_id IS NOT NULL
            THEN rank() OVER (PARTITION BY weighting, account_id ORDER BY overall DESC) END AS account_standing
FROM (
    SELECT cv_id, account_id, weighting,
           printf('%.1f', structure_score * s + language_score * l + presentation_score * p)::DOUBLE AS overall
    FROM quality_score JOIN cv_files USING (cv_id),
         (VALUES ('default', 0.5, 0.4, 0.1), ('language_first', 0.3, 0.6, 0.1), ('balanced', 0.4, 0.3, 0.3))
             AS weightings(weighting, s, l, p)
)
