-- uses: spelling_issues, lexicons
SELECT lang, word,
       (row_number() OVER (PARTITION BY lang, word ORDER BY distance, entry))::INT AS suggestion_rank,
       entry AS suggestion, distance::INT AS distance
FROM (
    -- levenshtein counts bytes, so each pair's other letters are first given ASCII stand-ins.
    SELECT lang, word, entry,
           regexp_replace(word || entry, '[ -~]', '', 'g') AS wide,
           levenshtein(translate(word, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789'),
                       translate(entry, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789')) AS distance
    FROM (SELECT DISTINCT lang, lower(replace(word, 'İ', 'i' || chr(775))) AS word FROM spelling_issues)
    JOIN lexicons USING (lang)
    WHERE CASE WHEN abs(length(word) - length(entry)) <= 2
               THEN levenshtein(word, entry) <= 2 + strlen(word || entry) - length(word || entry) END
)
WHERE distance IN (1, 2)
QUALIFY suggestion_rank <= 5
