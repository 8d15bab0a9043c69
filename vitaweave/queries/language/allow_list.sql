-- uses: acronym_terms, cv_text_extract, global_terms
SELECT cv_id, term, bool_or(source = 'tagger') AS from_tagger, bool_or(source = 'acronym') AS from_acronym,
       term IN (FROM global_terms) AS is_global
FROM (
    SELECT cv_id, 'tagger' AS source,
           lower(replace(regexp_replace(term, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 'İ', 'i' || chr(775))) AS term
    FROM cv_terms
    UNION ALL
    SELECT cv_id, 'acronym', lower(replace(term, 'İ', 'i' || chr(775))) FROM acronym_terms
)
WHERE term != '' AND cv_id IN (SELECT cv_id FROM cv_text_extract WHERE status = 'ok')
GROUP BY cv_id, term
