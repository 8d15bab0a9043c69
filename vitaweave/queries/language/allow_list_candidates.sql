-- uses: triaged_findings, job_skill_sets, allow_list
SELECT term, count(DISTINCT file_path) AS files, count(*) AS flags,
       term IN (SELECT skill FROM job_skill_sets) AS is_skill,
       (SELECT count(*) FROM allow_list a WHERE a.term = t.term AND from_tagger) AS tagged_cvs
FROM triaged_findings t JOIN cv_files USING (cv_id)
WHERE verdict = 'error' AND issue_type = 'misspelling' AND term != ''
GROUP BY term
HAVING files >= 3
