-- uses: quality_score
SELECT cv_id, make_timestamp(epoch_us(uploaded_at))::DATE AS upload_day, q.* EXCLUDE (cv_id)
FROM cv_files JOIN quality_score q USING (cv_id)
