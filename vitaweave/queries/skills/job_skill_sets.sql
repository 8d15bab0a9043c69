-- uses: job_skills
SELECT row_pos, skill, count(*)::INT AS mentions
FROM (
    SELECT row_pos, regexp_replace(skill, $$^[\[\]'"\t-\r\x85\pZ]+|[\[\]'"\t-\r\x85\pZ]+\z$$, '', 'g') AS skill
    FROM job_skills
)
WHERE skill != ''
GROUP BY ALL
