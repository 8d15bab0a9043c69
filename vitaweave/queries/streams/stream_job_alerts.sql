-- uses: job_feed_load, job_vocabulary, cv_vectors
WITH texts AS (
    SELECT record_no, job_id,
           lower(replace(concat_ws(' ', title, description, required_skills), 'İ', 'i' || chr(775))) AS text
    FROM job_feed_load WHERE status = 'ok'
), vectors AS (
    SELECT record_no, job_id, term, sum(idf) / sqrt(sum(sum(idf) ** 2) OVER (PARTITION BY record_no)) AS weight
    FROM (SELECT record_no, job_id, unnest(regexp_extract_all(text, '[a-z0-9]{2,}')) AS term FROM texts)
    JOIN job_vocabulary USING (term)
    GROUP BY record_no, job_id, term
)
SELECT record_no,
       (row_number() OVER (PARTITION BY record_no ORDER BY round(sum(v.weight * c.weight), 9) DESC, cv_id DESC))::INT
           AS alert_rank,
       job_id, cv_id, sum(v.weight * c.weight) AS score
FROM vectors v JOIN cv_vectors c USING (term)
GROUP BY record_no, job_id, cv_id
QUALIFY alert_rank <= 5
