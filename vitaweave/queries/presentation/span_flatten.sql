SELECT cv_id, page_no, (place - 1)::INT AS span_no,
       string_split(span.font, '+')[-1] AS font_name,
       round_even(span.size, 0)::BIGINT AS font_size
FROM (
    SELECT cv_id, page_no, unnest(spans) AS span, generate_subscripts(spans, 1) AS place
    FROM (
        SELECT DISTINCT cv_id, page_no,
               [s FOR s IN flatten([l.spans FOR l IN flatten([b.lines FOR b IN blocks])]) IF s IS NOT NULL] AS spans
        FROM cv_pages
    )
)
