-- uses: posting_similarities
SELECT s.row_pos,
       (row_number() OVER (PARTITION BY s.row_pos ORDER BY round(score, 9) DESC, other_row_pos DESC))::INT AS similar_rank,
       other_row_pos AS similar_row_pos, score
FROM posting_similarities s
JOIN job_postings a ON a.row_pos = s.row_pos
JOIN job_postings b ON b.row_pos = s.other_row_pos
WHERE (a.job_id = b.job_id) IS NOT TRUE
QUALIFY similar_rank <= 5
