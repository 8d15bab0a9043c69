-- uses: match_top_jobs
FROM match_top_jobs
