-- uses: cv_clean_text
SELECT lower(replace(written, 'İ', 'i' || chr(775))) AS word, count(*) AS mentions, count(DISTINCT file_path) AS files
FROM (SELECT cv_id, unnest(regexp_extract_all(clean_text, '\pL{2,}')) AS written FROM cv_clean_text)
JOIN cv_files USING (cv_id)
GROUP BY ALL
