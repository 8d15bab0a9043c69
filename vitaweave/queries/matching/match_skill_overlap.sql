-- uses: match_top_jobs, job_skill_sets, cv_skill_detect
SELECT cv_id, match_rank, row_pos,
       coalesce(list(skill ORDER BY skill) FILTER (skill IS NOT NULL), []) AS required,
       coalesce(list(skill ORDER BY skill) FILTER (d.mentions IS NOT NULL), []) AS "matched",
       coalesce(list(skill ORDER BY skill) FILTER (skill IS NOT NULL AND d.mentions IS NULL), []) AS missing,
       count(d.mentions) / nullif(count(skill), 0) AS skill_share
FROM match_top_jobs LEFT JOIN job_skill_sets USING (row_pos) LEFT JOIN cv_skill_detect d USING (cv_id, skill)
GROUP BY cv_id, match_rank, row_pos
