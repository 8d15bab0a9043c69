WITH spaced AS (
    SELECT row_pos,
           trim(regexp_replace(lower(experience), '[\t-\r\x85\pZ]+', ' ', 'g')) AS experience,
           trim(regexp_replace(lower(salary), '[\t-\r\x85\pZ]+', ' ', 'g')) AS salary,
           nullif(upper(regexp_replace(salary_unit, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')), '') AS currency
    FROM job_postings
), pieces AS (
    SELECT *,
           regexp_extract(experience, '^([0-9]{1,2}) ?(?:(\+)|[-–] ?([0-9]{1,2}))? ?(?:year|years|yrs)$',
                          ['low', 'plus', 'high']) AS e,
           regexp_extract(salary, '^([0-9]{1,9}) ?(k?) ?- ?([0-9]{1,9}) ?(k?)$', ['a', 'ak', 'b', 'bk']) AS s
    FROM spaced
), numbers AS (
    SELECT row_pos, currency,
           try_cast(e.low AS INT) AS n,
           CASE WHEN e.plus = '' THEN coalesce(try_cast(e.high AS INT), try_cast(e.low AS INT)) END AS m,
           try_cast(s.a AS BIGINT) * if(s.ak = 'k', 1000, 1) AS a,
           try_cast(s.b AS BIGINT) * if(s.bk = 'k', 1000, 1) AS b
    FROM pieces
)
SELECT row_pos,
       CASE WHEN m IS NULL OR m >= n THEN n END AS min_years,
       CASE WHEN m >= n THEN m END AS max_years,
       CASE WHEN b > 0 AND b >= a THEN a END AS salary_low,
       CASE WHEN b > 0 AND b >= a THEN b END AS salary_high,
       currency
FROM numbers
