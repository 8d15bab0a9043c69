-- uses: contact_strip
SELECT cv_id,
       coalesce(array_to_string([line FOR line IN lines IF regexp_matches(line, '[a-z]')], chr(10)), '') AS clean_text,
       len(regexp_extract_all(clean_text, '[\pL\pN_]+')) AS word_count
FROM (SELECT cv_id, regexp_split_to_array(text, '[\n-\r\x1c-\x1e\x85\x{2028}\x{2029}]') AS lines FROM contact_strip)
