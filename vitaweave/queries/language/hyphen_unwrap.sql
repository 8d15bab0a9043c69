-- uses: unicode_repair
SELECT cv_id, regexp_replace(text, '([\pL\pN_])-[\t-\r\x1c-\x1f\x85\pZ]*\n([\pL\pN_])', '\1-\2', 'g') AS text
FROM unicode_repair
