-- uses: cv_clean_text, issue_triage
SELECT cv_id, word_count, error_count,
       printf('%.1f', per_hundred)::DOUBLE AS density,
       printf('%.1f', greatest(100 - 5 * per_hundred, 0))::DOUBLE AS language_score
FROM (
    SELECT cv_id, word_count, count(issue_no) AS error_count,
           if(word_count = 0, 0, count(issue_no) / word_count * 100) AS per_hundred
    FROM cv_clean_text LEFT JOIN (FROM issue_triage WHERE verdict = 'error') USING (cv_id)
    GROUP BY cv_id, word_count
)
