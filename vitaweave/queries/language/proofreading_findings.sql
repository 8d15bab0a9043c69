-- uses: spelling_issues, spelling_suggestions, rule_issues, entity_terms, acronym_terms, global_terms, cv_clean_text
-- The proofreading report without the wording of its messages.
WITH corrections AS (
    SELECT lang, word AS term, string_agg(suggestion, ', ' ORDER BY suggestion_rank) AS listed
    FROM spelling_suggestions GROUP BY ALL
), flagged AS (
    SELECT *, lower(replace(snippet, 'İ', 'i' || chr(775))) AS term
    FROM (SELECT cv_id, error_offset, 'SPELLING' AS rule_id, 'misspelling' AS issue_type, word AS snippet, lang
          FROM spelling_issues
          UNION ALL
          SELECT cv_id, error_offset, rule_id, issue_type, snippet, NULL FROM rule_issues
          WHERE issue_type != 'whitespace')
), own_terms AS (
    SELECT cv_id, lower(replace(term, 'İ', 'i' || chr(775))) AS term
    FROM (SELECT cv_id, term FROM entity_terms UNION SELECT cv_id, term FROM acronym_terms)
)
SELECT cv_id, (row_number() OVER (PARTITION BY cv_id ORDER BY error_offset, rule_id))::INT AS error_no, error_offset,
       len(lines_so_far)::INT AS line_no, (length(lines_so_far[-1]) + 1)::INT AS col_no, rule_id, issue_type, snippet,
       string_split(clean_text, chr(10))[line_no] AS source_line,
       repeat(' ', col_no - 1) || repeat('^', length(snippet)) AS carets, coalesce(listed, '<none>') AS suggestions
FROM (
    SELECT *, string_split(left(clean_text, error_offset), chr(10)) AS lines_so_far
    FROM flagged ANTI JOIN own_terms USING (cv_id, term) ANTI JOIN global_terms USING (term)
    JOIN cv_clean_text USING (cv_id) LEFT JOIN corrections USING (lang, term)
)
