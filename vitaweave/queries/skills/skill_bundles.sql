-- uses: job_skill_sets
WITH RECURSIVE subsets AS (
    SELECT row_pos, [skill] AS skills FROM job_skill_sets
    UNION ALL
    SELECT row_pos, list_append(skills, skill)
    FROM subsets JOIN job_skill_sets USING (row_pos)
    WHERE skill > skills[-1] AND len(skills) < 4
), baskets AS (
    SELECT count(DISTINCT row_pos) AS n FROM job_skill_sets
), frequent AS (
    SELECT skills, count(*) AS postings, count(*) / n AS support
    FROM subsets, baskets GROUP BY skills, n HAVING count(*) >= 3 AND count(*) * 200 >= n
)
SELECT b.skills, b.postings, b.support, b.support / product(s.support) AS lift
FROM frequent b JOIN frequent s ON len(s.skills) = 1 AND list_contains(b.skills, s.skills[1])
WHERE len(b.skills) > 1
GROUP BY b.skills, b.postings, b.support
