-- uses: job_vectors
SELECT a.row_pos, b.row_pos AS other_row_pos, sum(a.weight * b.weight) AS score
FROM job_vectors a JOIN job_vectors b ON a.term = b.term AND a.row_pos != b.row_pos
GROUP BY ALL
