-- uses: cv_clean_text
WITH pieces AS (
    SELECT cv_id, place, piece,
           sum(length(piece)) OVER in_order - length(piece) AS start,
           lead(piece) OVER in_order AS second,
           lead(piece, 2) OVER in_order AS third
    FROM (
        SELECT cv_id, unnest(parts) AS piece, generate_subscripts(parts, 1) AS place
        FROM (SELECT cv_id, regexp_extract_all(clean_text, '(?s)[\pL\pN_]+| +|[!?,;]+|.') AS parts FROM cv_clean_text)
    )
    WINDOW in_order AS (PARTITION BY cv_id ORDER BY place)
), doubled AS (
    SELECT *, place - 2 * row_number() OVER (PARTITION BY cv_id ORDER BY place) AS chain
    FROM pieces WHERE regexp_full_match(piece, '\pL+') AND second = ' ' AND third = piece
), found AS (
    (SELECT cv_id, 'DOUBLED_WORD' AS rule_id, start, piece || ' ' || third AS snippet, 'duplication' AS issue_type
     FROM doubled QUALIFY row_number() OVER (PARTITION BY cv_id, chain ORDER BY place) % 2 = 1)
    UNION ALL
    SELECT cv_id, 'ARTICLE_FORM', start, 'a ' || third, 'grammar'
    FROM (
        SELECT *, place - 2 * row_number() OVER (PARTITION BY cv_id ORDER BY place) AS chain
        FROM pieces WHERE piece = 'a' AND second = ' ' AND third[1] IN ('a', 'e', 'i', 'o')
    )
    QUALIFY row_number() OVER (PARTITION BY cv_id, chain ORDER BY place) % 2 = 1
    UNION ALL
    SELECT cv_id, 'SMALL_PRONOUN', start, piece, 'typographical' FROM pieces WHERE piece = 'i'
    UNION ALL
    SELECT cv_id, 'REPEATED_SIGN', start, piece, 'typographical' FROM pieces WHERE regexp_full_match(piece, '[!?,;]{2,}')
    UNION ALL
    SELECT cv_id, 'WHITESPACE_RULE', start, piece, 'whitespace' FROM pieces WHERE starts_with(piece, '  ')
    UNION ALL
    SELECT cv_id, 'COMMA_PARENTHESIS_WHITESPACE', start + length(piece) - 1, ' ' || second[1], 'whitespace'
    FROM pieces WHERE piece[1] = ' ' AND second[1] IN (',', ')')
)
SELECT cv_id, rule_id, start::INT AS error_offset, length(snippet)::INT AS error_length, snippet, issue_type FROM found
