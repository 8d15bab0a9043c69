-- uses: readable_cvs, stop_words
SELECT cv_id, term, count(*) AS term_count
FROM (
    SELECT cv_id, unnest(regexp_extract_all(lower(replace(text, 'İ', 'i' || chr(775))), '[a-z0-9]{2,}')) AS term
    FROM readable_cvs
)
ANTI JOIN stop_words USING (term)
GROUP BY ALL
