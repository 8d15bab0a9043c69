-- uses: readable_cvs
SELECT cv_id,
       if(regexp_matches(text, '(^|\n)-[\t-\r\x1c-\x1f\x85\pZ]')
          AND regexp_matches(text, '(^|\n)•[\t-\r\x1c-\x1f\x85\pZ]'), 3, 5) AS bullet_score,
       CASE WHEN NOT regexp_matches(spaced, '\p{Nd}{4} ?– ?\p{Nd}{4}') THEN 1
            WHEN regexp_matches(spaced, '\p{Nd}{4} ?- ?\p{Nd}{4}') THEN 3
            ELSE 5 END AS date_score,
       (bullet_score + date_score) // 2 AS consistency
FROM (SELECT *, regexp_replace(text, '[\t-\r\x1c-\x1f\x85\pZ]+', ' ', 'g') AS spaced FROM readable_cvs)
