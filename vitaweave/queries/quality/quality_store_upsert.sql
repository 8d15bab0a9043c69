-- uses: quality_score
SELECT file_path, cv_id, uploaded_at, overall, failed_steps, count(*) OVER (PARTITION BY file_path) AS uploads
FROM cv_files JOIN quality_score USING (cv_id)
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY uploaded_at DESC, cv_id DESC) = 1
