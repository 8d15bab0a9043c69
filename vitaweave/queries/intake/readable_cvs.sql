-- uses: cv_text_extract
FROM cv_text_extract WHERE status != 'failed'
