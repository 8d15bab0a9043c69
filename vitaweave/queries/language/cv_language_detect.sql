-- uses: cv_clean_text, checked_words, lexicons
WITH leaders AS (
    SELECT cv_id, lang, count(*) AS hits FROM checked_words JOIN lexicons USING (entry) GROUP BY cv_id, lang
    QUALIFY row_number() OVER (PARTITION BY cv_id ORDER BY count(*) DESC, lang) = 1
)
SELECT cv_id, lang, coalesce(hits, 0) AS hits, coalesce(n, 0) AS checked_words
FROM cv_clean_text
LEFT JOIN leaders USING (cv_id)
LEFT JOIN (SELECT cv_id, count(*) AS n FROM checked_words GROUP BY cv_id) USING (cv_id)
