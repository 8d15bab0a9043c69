-- uses: cv_clean_text, allow_list, global_terms
WITH cut AS (
    SELECT i.*,
           CASE WHEN error_length > 0 THEN substr(clean_text, error_offset + 1, error_length)
                WHEN NOT regexp_full_match(context, '[\t-\r\x85\pZ]*') THEN context
                ELSE substr(clean_text, error_offset + 1, 40) END AS flagged,
           regexp_replace(flagged, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS snippet,
           lower(replace(snippet, 'İ', 'i' || chr(775))) AS term
    FROM (SELECT DISTINCT * FROM cv_issues) i JOIN cv_clean_text USING (cv_id)
)
SELECT *,
       CASE WHEN rule_id IN ('WHITESPACE_RULE', 'COMMA_PARENTHESIS_WHITESPACE', 'PUNCTUATION_PARAGRAPH_END',
                             'UPPERCASE_SENTENCE_START', 'HYPHENATION') THEN 'cosmetic'
            WHEN term IN (FROM global_terms) THEN 'allowed'
            WHEN EXISTS (FROM allow_list a WHERE a.cv_id = cut.cv_id AND a.term = cut.term) THEN 'allowed'
            ELSE 'error' END AS verdict
FROM cut
