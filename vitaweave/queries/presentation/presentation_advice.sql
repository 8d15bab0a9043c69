-- uses: presentation_score
SELECT cv_id, dimension, score, coalesce(text, '') AS advice_text
FROM (
    SELECT cv_id,
           unnest(['Typography', 'Layout', 'Consistency', 'PageLength', 'ATS']) AS dimension,
           unnest([typography, layout, consistency, page_length, ats]) AS score
    FROM presentation_score
)
LEFT JOIN advice USING (dimension, score)
