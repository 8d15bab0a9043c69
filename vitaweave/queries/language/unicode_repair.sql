-- uses: cv_text_extract
-- DuckDB has NFC but no NFKC, so the compatibility characters that CVs commonly hold are spelled out.
SELECT cv_id,
       text.translate(chr(160) || '²０１２３４５６７８９', ' 20123456789').replace('…', '...')
           .replace('ﬀ', 'ff').replace('ﬁ', 'fi').replace('ﬂ', 'fl').replace('ﬃ', 'ffi').replace('ﬄ', 'ffl')
           .nfc_normalize()
           .replace(chr(61441), 'fi').replace(chr(61442), 'fl')
           .regexp_replace('[\x{AD}\x{200B}\x{FEFF}]', '', 'g') AS text
FROM cv_text_extract
WHERE status = 'ok'
