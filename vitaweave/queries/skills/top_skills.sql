-- uses: job_skills
SELECT (row_number() OVER (ORDER BY count(*) DESC, min([row_pos, item_no])))::INT AS skill_rank,
       skill,
       count(*) AS mentions
FROM job_skills
GROUP BY skill
QUALIFY skill_rank <= 20
