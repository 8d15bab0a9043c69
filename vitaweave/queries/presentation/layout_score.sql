-- uses: margin_check
SELECT cv_id, white_ratio,
       CASE WHEN white_ratio > 0.7 THEN 2 WHEN white_ratio >= 0.5 THEN 1 ELSE 0 END AS bonus,
       if(left_margin IS NULL, 0, bonus + if(margins_ok, 3, 0)) AS layout
FROM margin_check
LEFT JOIN (
    SELECT cv_id, count(*) FILTER (grey > 250) / nullif(count(grey), 0) AS white_ratio
    FROM (SELECT cv_id, unnest(pixels) AS grey FROM (SELECT DISTINCT * FROM cv_raster WHERE page_no = 0))
    GROUP BY cv_id
) USING (cv_id)
