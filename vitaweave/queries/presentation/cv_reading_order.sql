WITH gaps AS (
    SELECT *, row_number() OVER across AS place,
           x0 - max(x1) OVER (across ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
    FROM (SELECT DISTINCT * FROM cv_words WHERE y_bottom - y_top >= 4)
    WINDOW across AS (PARTITION BY cv_id, page_no ORDER BY x0, x1, y_top, word, y_bottom)
), lines AS (
    SELECT cv_id, page_no, column_no, y_top, count(*) AS words, string_agg(word, ' ' ORDER BY place) AS line
    FROM (SELECT *, count(*) FILTER (gap IS NULL OR gap > 24) OVER (PARTITION BY cv_id, page_no ORDER BY place)
                        AS column_no FROM gaps)
    GROUP BY ALL
)
SELECT cv_id, page_no, count(DISTINCT column_no)::INT AS column_count, coalesce(sum(words), 0)::BIGINT AS visible_words,
       coalesce(string_agg(line, chr(10) ORDER BY column_no, y_top), '') AS text
FROM (SELECT DISTINCT cv_id, page_no FROM cv_words) LEFT JOIN lines USING (cv_id, page_no)
GROUP BY cv_id, page_no
