-- uses: decoded_pdfs, judged_spans
SELECT cv_id, count(approved) AS spans, count(*) FILTER (NOT approved) AS bad_spans,
       if(spans = 0, 0, round_even((1 - bad_spans / spans) * 5, 0))::INT AS typography
FROM decoded_pdfs LEFT JOIN judged_spans USING (cv_id)
GROUP BY cv_id
