-- uses: decoded_pdfs, typography_score, layout_score, consistency_score
SELECT cv_id, typography, layout, consistency,
       CASE page_count WHEN 1 THEN 5 WHEN 2 THEN 3 ELSE 0 END AS page_length,
       if(regexp_matches(text, '<img|https?://[^\t-\r\x1c-\x1f\x85\pZ]+\.(png|jpg|svg)'), 0, 5) AS ats,
       (4 * (typography + layout + consistency + page_length + ats))::DOUBLE AS presentation_score
FROM decoded_pdfs
JOIN typography_score USING (cv_id)
JOIN layout_score USING (cv_id)
JOIN consistency_score USING (cv_id)
