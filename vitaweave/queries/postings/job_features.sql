-- uses: job_text_normalize, stop_words, top_skills, job_skills
WITH counts AS (
    SELECT row_pos, term, count(*) AS n
    FROM (SELECT row_pos, unnest(string_split(feature_text, ' ')) AS term FROM job_text_normalize)
    ANTI JOIN stop_words USING (term)
    WHERE length(term) >= 2
    GROUP BY ALL
), vocabulary AS (
    SELECT term, ln((1 + (SELECT count(*) FROM job_postings)) / (1 + count(*))) + 1 AS idf
    FROM counts GROUP BY term ORDER BY sum(n) DESC, term LIMIT 100
)
SELECT row_pos, 'term' AS kind, term AS feature,
       n * idf / sqrt(sum((n * idf) ** 2) OVER (PARTITION BY row_pos)) AS feature_value
FROM counts JOIN vocabulary USING (term)
UNION ALL
SELECT p.row_pos, 'skill', t.skill, EXISTS (FROM job_skills s WHERE s.row_pos = p.row_pos AND s.skill = t.skill)::DOUBLE
FROM job_postings p, top_skills t
