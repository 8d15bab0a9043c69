-- uses: raw_words
SELECT cv_id, word AS term, count(*) AS mentions
FROM raw_words
WHERE status = 'ok' AND regexp_full_match(word, '\p{Lu}+s?')
GROUP BY ALL
