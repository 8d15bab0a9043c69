-- uses: cv_text_extract
FROM cv_text_extract WHERE kind = 'pdf' AND status = 'ok'
