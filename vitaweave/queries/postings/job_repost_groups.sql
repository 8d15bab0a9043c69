-- uses: posting_similarities
WITH RECURSIVE links AS (
    SELECT a.row_pos, b.row_pos AS other FROM job_postings a JOIN job_postings b USING (job_id)
    UNION
    SELECT a.row_pos, b.row_pos
    FROM posting_similarities s
    JOIN job_postings a ON a.row_pos = s.row_pos
    JOIN job_postings b ON b.row_pos = s.other_row_pos
    WHERE a.company_name = b.company_name AND round(score, 9) >= 0.9
), reached AS (
    SELECT row_pos, row_pos AS other FROM job_postings
    UNION
    SELECT reached.row_pos, links.other FROM reached JOIN links ON links.row_pos = reached.other
)
SELECT row_pos, min(other) AS group_row_pos, count(*) AS group_size, row_pos = max(other) AS is_newest
FROM reached
GROUP BY row_pos
