WITH distinct_rows AS (
    SELECT 'cv_pages' AS table_name, cv_id, page_no, n FROM (SELECT *, count(*) AS n FROM cv_pages GROUP BY ALL)
    UNION ALL SELECT 'cv_words', cv_id, page_no, n FROM (SELECT *, count(*) AS n FROM cv_words GROUP BY ALL)
    UNION ALL SELECT 'cv_raster', cv_id, page_no, n FROM (SELECT *, count(*) AS n FROM cv_raster GROUP BY ALL)
    UNION ALL SELECT 'cv_fields', cv_id, 0, n FROM (SELECT *, count(*) AS n FROM cv_fields GROUP BY ALL)
    UNION ALL SELECT 'cv_issues', cv_id, 0, n FROM (SELECT *, count(*) AS n FROM cv_issues GROUP BY ALL)
    UNION ALL SELECT 'cv_terms', cv_id, 0, n FROM (SELECT *, count(*) AS n FROM cv_terms GROUP BY ALL)
), due AS (
    SELECT cv_id, 'cv_fields' AS table_name FROM cv_files
    UNION ALL
    SELECT cv_id, unnest(['cv_pages', 'cv_words', 'cv_raster'])
    FROM cv_files WHERE lower(file_path) LIKE '%.pdf' AND decode_error IS NULL
), findings AS (
    SELECT cv_id, table_name, 'orphan' AS problem, sum(n) AS amount
    FROM distinct_rows ANTI JOIN cv_files USING (cv_id) GROUP BY cv_id, table_name
    UNION ALL
    SELECT cv_id, table_name, 'repeated', sum(n) - count(*) FROM distinct_rows GROUP BY cv_id, table_name
    UNION ALL
    SELECT cv_id, table_name, 'missing', 1
    FROM due ANTI JOIN (FROM distinct_rows WHERE page_no = 0) USING (cv_id, table_name)
    UNION ALL
    SELECT cv_id, 'cv_pages', 'gap', max(page_no) + 1 - count(DISTINCT page_no) FILTER (page_no >= 0)
    FROM cv_pages GROUP BY cv_id
)
SELECT cv_id, table_name, problem, amount::BIGINT AS amount FROM findings WHERE amount > 0
