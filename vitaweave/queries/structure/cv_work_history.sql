-- uses: readable_cvs, cv_sections
-- There is no looking behind, so every run of letters and numbers is first put in angle brackets.
WITH found AS (
    SELECT cv_id, unnest(regexp_extract_all(
        regexp_replace(translate(body, '<>', '##'), '([\pL\pN]+)', '<\1>', 'g'),
        '(?:<(0[1-9]|1[0-2])>/)?<((?:19|20)[0-9]{2})>[\t-\r\x85\pZ]*[-–—/][\t-\r\x85\pZ]*'
        || '(?:(?:<(0[1-9]|1[0-2])>/)?<((?:19|20)[0-9]{2})>|(?i:<present>|<aujourd>''<hui>))',
        ['from_month', 'from_year', 'to_month', 'to_year'])) AS p
    FROM cv_sections WHERE section = 'experience'
), spans AS (
    SELECT cv_id, range(
        p.from_year::INT * 12 + coalesce(try_cast(p.from_month AS INT), 1),
        coalesce(try_cast(p.to_year AS INT) * 12 + coalesce(try_cast(p.to_month AS INT), 1),
                 year(make_timestamp(epoch_us(uploaded_at))) * 12 + month(make_timestamp(epoch_us(uploaded_at))))
    ) AS covered
    FROM found JOIN cv_files USING (cv_id)
)
SELECT cv_id, count(covered)::INT AS periods, nullif(list_unique(flatten(list(covered))), 0) / 12 AS worked_years
FROM readable_cvs LEFT JOIN (FROM spans WHERE len(covered) > 0) USING (cv_id)
GROUP BY cv_id
