-- uses: decoded_pdfs
SELECT cv_id, left_margin, right_margin, top_margin, bottom_margin,
       coalesce(left_margin >= 36 AND right_margin >= 36 AND top_margin >= 36 AND bottom_margin >= 36, false) AS margins_ok
FROM decoded_pdfs
LEFT JOIN (
    SELECT cv_id, min(x0) AS left_margin, min(width - x1) AS right_margin,
           min(y_top) AS top_margin, min(height - y_bottom) AS bottom_margin
    FROM cv_words JOIN cv_pages USING (cv_id, page_no)
    WHERE page_no = 0
    GROUP BY cv_id
) USING (cv_id)
