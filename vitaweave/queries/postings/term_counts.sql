-- uses: job_text_normalize, stop_words
SELECT row_pos, term, count(*) AS term_count
FROM (SELECT row_pos, unnest(string_split(match_text, ' ')) AS term FROM job_text_normalize)
ANTI JOIN stop_words USING (term)
WHERE length(term) >= 2
GROUP BY ALL
