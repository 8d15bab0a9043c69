-- uses: triaged_findings, cv_clean_text
SELECT cv_id,
       (row_number() OVER (PARTITION BY cv_id ORDER BY error_offset, issue_no))::INT AS error_no,
       issue_no,
       len(lines_so_far)::INT AS line_no,
       (length(lines_so_far[-1]) + greatest(error_offset - length(clean_text), 0) + 1)::INT AS col_no,
       coalesce(rule_id, '<rule>') AS rule_id,
       string_split(clean_text, chr(10))[len(lines_so_far)] AS source_line,
       repeat(' ', col_no - 1) || repeat('^', greatest(coalesce(error_length, 1), 1)) AS carets,
       coalesce(message, '') AS message,
       coalesce(nullif(array_to_string([r FOR r IN replacements IF r IS NOT NULL][1:5], ', '), ''), '<none>') AS suggestions,
       coalesce(issue_type, '') AS issue_type
FROM (
    SELECT *, string_split(left(clean_text, error_offset), chr(10)) AS lines_so_far
    FROM triaged_findings JOIN cv_clean_text USING (cv_id)
    WHERE verdict = 'error'
)
