-- uses: match_refresh, job_catalog_merge, job_versions
WITH firsts AS (
    SELECT job_id, if(count(changed_at) = count(*), min(changed_at), NULL) AS first_listed_at
    FROM job_versions GROUP BY job_id
), lasts AS (
    SELECT cv_id, max(viewed_at) AS last_viewed_at FROM shortlist_views GROUP BY cv_id
)
SELECT account_id, cv_id, job_id, new_rank AS match_rank, title, apply_link, new_score AS score,
       first_listed_at, last_viewed_at
FROM match_refresh
JOIN cv_files USING (cv_id) JOIN job_catalog_merge USING (job_id) JOIN firsts USING (job_id)
LEFT JOIN lasts USING (cv_id)
WHERE account_id IS NOT NULL AND new_score > 0 AND (last_viewed_at IS NULL OR first_listed_at > last_viewed_at)
