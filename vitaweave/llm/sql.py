"""DuckDB reference SQL that the tests compare some queries against. Assumes small tables with unique ids."""

_WORDS = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"
_LOWER_WORDS = _WORDS.replace(
    "text",
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')",
)

QUALITY_SIGNALS = rf"""
WITH split AS (
    SELECT doc_id, {_WORDS} AS words, len(regexp_extract_all(coalesce(text, ''), '[#*$%&|<>]')) AS n_symbols,
           [l FOR l IN string_split(coalesce(text, ''), chr(10)) IF regexp_matches(l, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), twice AS (
    SELECT doc_id, place FROM split, range(1, len(words) - 3) places(place)
    QUALIFY count(*) OVER (PARTITION BY doc_id, words[place:place + 4]) > 1
), repeated AS (
    SELECT doc_id, count(DISTINCT place + step) AS n FROM twice, range(5) steps(step) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(length(array_to_string(words, '')), 0) AS word_chars, n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines, coalesce(n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM split LEFT JOIN repeated USING (doc_id)
"""

WORDS_LEFT_AFTER_REPEATS = f"""
WITH words AS (
    SELECT doc_id, generate_subscripts(listed, 1) AS place, unnest(listed) AS word
    FROM (SELECT doc_id, {_WORDS} AS listed FROM documents)
), windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS ahead
    FROM words
), judged AS (
    SELECT *, len(ahead) = 20 AND row_number() OVER (PARTITION BY ahead ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), marked AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN marked USING (doc_id)
GROUP BY doc_id
"""

# DuckDB has no CRC-32, so this requires a ``folds`` table of doc_id and fold. A space is the end-of-text token.
WORD_FREQUENCY_SCORES = f"""
WITH tokens AS (
    SELECT doc_id, fold = 1 AS held_out, unnest({_LOWER_WORDS} || [' ']) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS seen FROM tokens WHERE NOT held_out GROUP BY token
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(seen) AS n_known, total::BIGINT AS train_tokens,
       sum(log10((coalesce(seen, 0) + 0.5) / (total + 0.5 * (kinds + 1)))) AS base_score
FROM tokens LEFT JOIN counts USING (token), (SELECT sum(seen) AS total, count(*) AS kinds FROM counts)
GROUP BY doc_id, held_out, total
"""

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE sets AS (
    SELECT doc_id, list_distinct([array_to_string(words[i:i + 1], ' ')
                                  FOR i IN range(1, greatest(len(words), 2)) IF len(words) > 0]) AS shingles
    FROM (SELECT doc_id, {_LOWER_WORDS} AS words FROM documents)
), entries AS (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
), links AS MATERIALIZED (
    SELECT a.doc_id AS one, b.doc_id AS other FROM entries a JOIN entries b USING (shingle)
    GROUP BY one, other, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached AS (
    SELECT doc_id, doc_id AS one FROM documents UNION SELECT doc_id, other FROM reached JOIN links USING (one)
)
SELECT doc_id, len(shingles) AS n_shingles, component_id, doc_id = component_id AS kept
FROM sets JOIN (SELECT doc_id, min(one) AS component_id FROM reached GROUP BY doc_id) USING (doc_id)
"""

INFILLING_EXAMPLES = """
WITH drawn AS (
    SELECT doc_id, coalesce(text, '') AS whole, length(whole) AS n,
           [('0x' || substr(sha256('1:' || doc_id), 1 + 8 * i, 8))::BIGINT FOR i IN range(4)] AS h
    FROM documents
), cut AS (
    SELECT *, least(h[1] % (n + 1), h[2] % (n + 1)) AS low, greatest(h[1] % (n + 1), h[2] % (n + 1)) AS high,
           '<P>' || left(whole, low) AS head, '<M>' || substr(whole, low + 1, high - low) AS middle,
           '<S>' || substr(whole, high + 1) AS tail,
           CASE WHEN n = 0 OR regexp_matches(whole, '<[PSM]>') OR h[3] % 100 >= 90 THEN 'plain'
                WHEN h[4] % 100 < 20 THEN 'spm' ELSE 'psm' END AS form
    FROM drawn
)
SELECT doc_id, n, form, if(form = 'plain', NULL, low) AS prefix_chars,
       if(form = 'plain', NULL, high - low) AS middle_chars,
       sha256(CASE form WHEN 'psm' THEN head || tail || middle WHEN 'spm' THEN tail || head || middle ELSE whole END)
           AS output_sha256,
       sha256(whole) AS restored_sha256
FROM cut
"""

HARD_NEGATIVES = """
WITH usable AS (
    SELECT vec_id, label, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector
    FROM embeddings
    WHERE label IS NOT NULL AND len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT a.vec_id AS anchor_id, o.vec_id, a.label = o.label AS same,
           list_dot_product(a.vector, o.vector)::BIGINT AS score
    FROM usable a JOIN usable o ON a.vec_id != o.vec_id
    WHERE a.vec_id % 50 = 0
), positives AS (
    SELECT * FROM scored WHERE same QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, p.vec_id AS positive_id,
       (row_number() OVER (PARTITION BY anchor_id, p.vec_id ORDER BY n.score DESC, n.vec_id))::INT AS rank,
       n.vec_id AS negative_id, p.score AS positive_score, n.score AS negative_score
FROM positives p JOIN scored n USING (anchor_id)
WHERE NOT n.same AND 100 * n.score BETWEEN 50 * p.score AND 95 * p.score
QUALIFY rank <= 3
"""
