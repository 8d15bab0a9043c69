-- uses: readable_cvs
-- Every word of the uncleaned texts, with the text between it and the word before.
SELECT cv_id, status, place,
       regexp_extract(piece, '^[^\pL\pN_]*') AS gap,
       regexp_extract(piece, '[\pL\pN_]+') AS word,
       lower(replace(regexp_extract(piece, '[\pL\pN_]+'), 'İ', 'i' || chr(775))) AS lower_word
FROM (
    SELECT cv_id, status, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT cv_id, status, regexp_extract_all(text, '[^\pL\pN_]*[\pL\pN_]+') AS pieces FROM readable_cvs)
)
