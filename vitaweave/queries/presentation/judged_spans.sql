-- uses: span_flatten, decoded_pdfs
SELECT *,
       coalesce(font_size BETWEEN 10 AND 16 AND font_name IN (
           'Arial', 'Calibri', 'Times New Roman', 'Georgia', 'Helvetica', 'Cambria', 'Verdana',
           'TimesNRMTPro', 'TimesNRMTPro-SemiBold', 'TimesNRMTPro-Bold'), false) AS approved
FROM span_flatten SEMI JOIN decoded_pdfs USING (cv_id)
