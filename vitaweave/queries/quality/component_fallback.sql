-- uses: cv_text_extract
WITH uploads AS (
    SELECT cv_id, kind,
           CASE WHEN status = 'ok' THEN NULL
                WHEN status = 'lossy' THEN 'not valid UTF-8'
                WHEN kind = 'txt' THEN 'no content'
                ELSE coalesce('not decoded: ' || decode_error, 'no pages') END AS reason
    FROM cv_text_extract JOIN cv_files USING (cv_id)
)
SELECT cv_id, 'structure' AS step, 'no parsed fields' AS reason FROM uploads ANTI JOIN cv_fields USING (cv_id)
UNION ALL
SELECT cv_id, 'language', reason FROM uploads WHERE reason IS NOT NULL
UNION ALL
SELECT cv_id, 'presentation', if(kind = 'txt', 'not a PDF', reason) FROM uploads WHERE kind = 'txt' OR reason IS NOT NULL
