-- uses: match_skill_overlap
SELECT cv_id,
       (row_number() OVER (PARTITION BY cv_id ORDER BY count(*) DESC, min(match_rank), skill))::INT AS gap_rank,
       skill, count(*)::INT AS jobs_needing, min(match_rank) AS best_match_rank
FROM (SELECT cv_id, match_rank, unnest(missing) AS skill FROM match_skill_overlap)
GROUP BY cv_id, skill
QUALIFY gap_rank <= 3
