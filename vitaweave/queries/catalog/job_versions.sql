-- uses: job_feed_load
SELECT * EXCLUDE (row_pos, posted_at), posted_at AS changed_at, 0 AS from_feed, row_pos AS sequence_no
FROM job_postings WHERE job_id IS NOT NULL
UNION ALL
SELECT l.* EXCLUDE (record_no, status), f.sent_at, 1, f.record_no
FROM job_feed_load l JOIN job_feed f ON f.record_no = l.record_no WHERE status = 'ok'
