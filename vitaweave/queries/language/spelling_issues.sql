-- uses: checked_words, cv_language_detect, lexicons
SELECT cv_id, error_offset, length(word)::INT AS error_length, word, lang
FROM checked_words JOIN cv_language_detect USING (cv_id) ANTI JOIN lexicons USING (lang, entry)
WHERE lang IS NOT NULL
