-- uses: triaged_findings
SELECT cv_id, issue_no, snippet, verdict FROM triaged_findings
