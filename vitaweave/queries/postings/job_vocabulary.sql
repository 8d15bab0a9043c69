-- uses: term_counts
SELECT term,
       (row_number() OVER (ORDER BY sum(term_count) DESC, term))::INT AS term_rank,
       sum(term_count)::BIGINT AS total,
       count(*) AS postings,
       ln((1 + (SELECT count(*) FROM job_postings)) / (1 + count(*))) + 1 AS idf
FROM term_counts
GROUP BY term
QUALIFY term_rank <= 200
