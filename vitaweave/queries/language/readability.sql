-- uses: cv_clean_text
SELECT *, CASE WHEN words > 0 THEN 4.71 * word_chars / words + 0.5 * words / sentences - 21.43 END AS ari
FROM (
    SELECT cv_id,
           len(regexp_extract_all(clean_text, '[\pL\pN_]')) AS word_chars,
           word_count AS words,
           len([piece FOR piece IN regexp_split_to_array(clean_text, '[.!?][\t-\r\x85\pZ]')
                IF regexp_matches(piece, '[\pL\pN_]')]) AS sentences
    FROM cv_clean_text
)
