-- uses: job_skill_sets
SELECT date_trunc('week', make_timestamp(epoch_us(posted_at)))::DATE - days AS window_start,
       skill, count(DISTINCT job_id) AS jobs
FROM job_postings JOIN job_skill_sets USING (row_pos), (VALUES (0), (7), (14), (21)) AS back(days)
WHERE posted_at IS NOT NULL AND job_id IS NOT NULL
GROUP BY ALL
