-- uses: job_features, job_text_normalize
SELECT (SELECT count(*) FROM job_postings) AS postings,
       count(DISTINCT feature)::INT AS features,
       count(*) AS filled_cells,
       (SELECT count(*) FROM job_postings) - count(DISTINCT row_pos) AS empty_postings,
       coalesce(list_sort(list(DISTINCT feature))[1:10], []) AS sample_features,
       (SELECT coalesce(list(feature_text ORDER BY row_pos)[1:5], []) FROM job_text_normalize) AS preview_texts
FROM job_features
WHERE kind = 'term'
