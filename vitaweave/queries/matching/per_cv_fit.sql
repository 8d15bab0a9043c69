-- uses: term_counts, cv_term_counts, readable_cvs
-- Every term of the corpus is ranked anew for every CV.
WITH corpus AS (
    SELECT cv_id, term, total, holders, 0 AS own
    FROM readable_cvs, (SELECT term, sum(term_count) AS total, count(*) AS holders FROM term_counts GROUP BY term)
    UNION ALL
    SELECT cv_id, term, term_count, 1, term_count FROM cv_term_counts
)
SELECT cv_id, term, sum(own)::BIGINT AS cv_count,
       ln((2 + (SELECT count(*) FROM job_postings)) / (1 + sum(holders))) + 1 AS idf
FROM corpus
GROUP BY cv_id, term
QUALIFY row_number() OVER (PARTITION BY cv_id ORDER BY sum(total) DESC, term) <= 200
