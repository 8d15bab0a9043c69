-- uses: job_versions
FROM (SELECT 'old' AS state, * FROM job_versions WHERE from_feed = 0 UNION ALL SELECT 'new', * FROM job_versions)
QUALIFY row_number() OVER (
    PARTITION BY state, job_id ORDER BY changed_at DESC NULLS LAST, from_feed DESC, sequence_no DESC) = 1
