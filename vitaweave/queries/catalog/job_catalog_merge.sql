-- uses: old_and_new_catalog
SELECT * EXCLUDE (state, from_feed, sequence_no),
       CASE WHEN NOT EXISTS (FROM job_postings p WHERE p.job_id = c.job_id) THEN 'inserted'
            WHEN from_feed = 1 THEN 'updated'
            ELSE 'kept' END AS outcome
FROM old_and_new_catalog c
WHERE state = 'new'
