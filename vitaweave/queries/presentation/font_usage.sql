-- uses: judged_spans
SELECT font_name, font_size, count(*) AS spans, count(DISTINCT cv_id) AS cvs,
       count(*) / sum(count(*)) OVER () AS span_share, approved
FROM judged_spans
WHERE font_name IS NOT NULL AND font_size IS NOT NULL
GROUP BY font_name, font_size, approved
