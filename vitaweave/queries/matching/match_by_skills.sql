-- uses: job_skill_sets, cv_skill_detect
SELECT cv_id,
       (row_number() OVER (PARTITION BY cv_id ORDER BY count(*) / n DESC, count(*) DESC, row_pos DESC))::INT AS match_rank,
       row_pos, count(*)::INT AS matched_count, n::INT AS required_count, count(*) / n AS skill_share
FROM (SELECT row_pos, skill, count(*) OVER (PARTITION BY row_pos) AS n FROM job_skill_sets)
JOIN cv_skill_detect USING (skill)
GROUP BY cv_id, row_pos, n
QUALIFY match_rank <= 5
