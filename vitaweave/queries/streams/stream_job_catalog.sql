-- uses: job_feed_load
SELECT job_id, record_no, sent_at,
       count(DISTINCT (sent_at, raw_record)) OVER (PARTITION BY job_id) AS versions,
       l.* EXCLUDE (job_id, record_no, status)
FROM job_feed_load l JOIN job_feed USING (record_no)
WHERE status = 'ok'
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY sent_at DESC, record_no DESC) = 1
