SELECT cv_id,
       count(*)::INT AS page_count,
       count(*) FILTER (page_no >= 0) <= max(page_no) AS has_gap,
       string_agg(coalesce(text, ''), chr(10) ORDER BY page_no) AS text
FROM (SELECT DISTINCT cv_id, page_no, text FROM cv_pages)
GROUP BY cv_id
