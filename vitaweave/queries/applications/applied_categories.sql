-- uses: current_postings
SELECT cv_id, category_id AS applied_category
FROM (SELECT DISTINCT cv_id, job_id FROM applications)
JOIN current_postings USING (job_id)
JOIN job_postings USING (row_pos)
WHERE category_id IS NOT NULL
GROUP BY cv_id, category_id
QUALIFY row_number() OVER (PARTITION BY cv_id ORDER BY count(*) DESC, category_id) = 1
