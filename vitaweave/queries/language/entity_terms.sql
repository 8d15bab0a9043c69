-- uses: raw_words
WITH names AS (
    SELECT entry FROM word_lists WHERE list_name = 'known_name'
), marked AS (
    SELECT *, regexp_matches(word, '^\p{Lu}') AS capital,
           capital AND place > 1 AND NOT regexp_matches(gap, '[.!?\n]') AS proper
    FROM raw_words WHERE status = 'ok'
), linked AS (
    SELECT *, proper AND gap = ' ' AND lag(proper, 1, false) OVER (PARTITION BY cv_id ORDER BY place) AS continues
    FROM marked
), runs AS (
    SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY cv_id ORDER BY place) AS run FROM linked
), terms AS (
    SELECT cv_id, word AS term FROM marked WHERE proper OR (capital AND lower_word IN (FROM names))
    UNION
    SELECT cv_id, string_agg(word, ' ' ORDER BY place) FROM runs WHERE proper GROUP BY cv_id, run
)
SELECT cv_id, term, lower(replace(term, 'İ', 'i' || chr(775))) IN (FROM names) AS known FROM terms
