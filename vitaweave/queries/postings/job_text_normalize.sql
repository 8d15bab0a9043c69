SELECT row_pos,
       trim(regexp_replace(lower(replace(concat_ws(' ', title, description), 'İ', 'i' || chr(775))),
                           '[^a-z0-9]+', ' ', 'g')) AS feature_text,
       trim(regexp_replace(lower(replace(concat_ws(' ', title, description, required_skills), 'İ', 'i' || chr(775))),
                           '[^a-z0-9]+', ' ', 'g')) AS match_text
FROM job_postings
