-- uses: page_text_assemble
-- Plain files are read as hex, of which the well-formed UTF-8 sequences are kept.
WITH uploads AS (
    SELECT *,
           CASE WHEN lower(file_path) LIKE '%.pdf' THEN 'pdf' ELSE 'txt' END AS kind,
           unhex(regexp_replace(
               hex(content),
               '((?:[0-7].|(?:C[2-9A-F]|D.)[89AB].'
               || '|(?:E0[AB].|ED[89].|E[1-9ABCEF][89AB].)[89AB].'
               || '|(?:F0[9AB].|F[1-3][89AB].|F48.)[89AB].[89AB].)+)|..',
               '\1', 'g')) AS valid_bytes
    FROM cv_files LEFT JOIN page_text_assemble USING (cv_id)
), judged AS (
    SELECT *,
           CASE WHEN kind = 'pdf' AND (decode_error IS NOT NULL OR page_count IS NULL) THEN 'failed'
                WHEN kind = 'txt' AND content IS NULL THEN 'failed'
                WHEN kind = 'txt' AND valid_bytes != content THEN 'lossy'
                ELSE 'ok' END AS status
    FROM uploads
)
SELECT cv_id, kind, status,
       CASE WHEN kind = 'pdf' AND status = 'ok' THEN page_count ELSE 0 END AS page_count,
       CASE WHEN status = 'failed' THEN NULL
            WHEN kind = 'pdf' THEN text
            ELSE regexp_replace(decode(valid_bytes), '\r\n|\r', chr(10), 'g') END AS text
FROM judged
