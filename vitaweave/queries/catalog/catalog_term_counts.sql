-- uses: old_and_new_catalog, stop_words
WITH texts AS (
    SELECT state, job_id, lower(replace(concat_ws(' ', title, description, required_skills), 'İ', 'i' || chr(775))) AS text
    FROM old_and_new_catalog
)
SELECT state, job_id, term, count(*) AS term_count
FROM (SELECT state, job_id, unnest(regexp_extract_all(text, '[a-z0-9]{2,}')) AS term FROM texts)
ANTI JOIN stop_words USING (term)
GROUP BY ALL
