-- uses: catalog_term_counts
SELECT *, new_total > 0 AND row_number() OVER (ORDER BY new_total DESC, term) <= 200 AS in_vocabulary
FROM (
    SELECT term,
           coalesce(sum(term_count) FILTER (state = 'old'), 0)::BIGINT AS old_total,
           count(*) FILTER (state = 'old') AS old_postings,
           coalesce(sum(term_count) FILTER (state = 'new'), 0)::BIGINT AS new_total,
           count(*) FILTER (state = 'new') AS new_postings
    FROM catalog_term_counts
    GROUP BY term
)
