WITH boxes AS (
    SELECT *, y_bottom - y_top < 4 AS tiny,
           x0 - max(x1) OVER (PARTITION BY cv_id, page_no, y_top ORDER BY x0, x1
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS gap
    FROM (SELECT DISTINCT * FROM cv_words)
), commonest AS (
    SELECT cv_id, page_no, word AS top_tiny_word FROM boxes WHERE tiny GROUP BY cv_id, page_no, word
    QUALIFY row_number() OVER (PARTITION BY cv_id, page_no ORDER BY count(*) DESC, word) = 1
)
SELECT cv_id, page_no, count(*) AS word_boxes, count(*) FILTER (tiny) AS tiny_words, top_tiny_word,
       count(DISTINCT y_top) AS text_lines, count(DISTINCT y_top) FILTER (gap > 24) AS split_lines
FROM boxes LEFT JOIN commonest USING (cv_id, page_no)
GROUP BY cv_id, page_no, top_tiny_word
