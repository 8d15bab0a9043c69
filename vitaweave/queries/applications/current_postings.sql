SELECT job_id, max(row_pos) AS row_pos FROM job_postings WHERE job_id IS NOT NULL GROUP BY job_id
