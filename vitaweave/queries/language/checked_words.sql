-- uses: cv_clean_text
SELECT cv_id, piece AS word, lower(replace(piece, 'İ', 'i' || chr(775))) AS entry,
       (sum(length(piece)) OVER (PARTITION BY cv_id ORDER BY place) - length(piece))::INT AS error_offset
FROM (
    SELECT cv_id, unnest(pieces) AS piece, generate_subscripts(pieces, 1) AS place
    FROM (SELECT cv_id, regexp_extract_all(clean_text, '\pL+|\PL+') AS pieces FROM cv_clean_text)
)
QUALIFY regexp_full_match(piece, '\pL{2,}')
