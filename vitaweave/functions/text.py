"""Column functions for decoding, normalising, tokenising and cleaning text.

Regex patterns are anchored or possessive wherever a naive pattern would take quadratic time on a
very long token.
"""

from __future__ import annotations

from string import ascii_lowercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    btrim,
    coalesce,
    concat_ws,
    decode,
    encode,
    flatten,
    get,
    java_method,
    lit,
    lower,
    make_valid_utf8,
    regexp_extract_all,
    regexp_replace,
    replace,
    sequence,
    split,
    struct,
    transform,
    trim,
    try_validate_utf8,
    when,
    zeroifnull,
)

from vitaweave.functions.characters import (
    DIGIT,
    LINE_BREAK,
    NON_SPACE,
    SPACE,
    SPACE_CHARS,
    WHITE_SPACE_TEXT,
    WHOLE_WORD_CHAR,
    WORD,
)

# Characters that NFKC does not normalise: the private-use ligatures of some PDF fonts, the soft hyphen,
# the zero-width space and the byte-order mark.
CHAR_REPLACEMENTS = {
    "\uf001": "fi",
    "\uf002": "fl",
    "\u00ad": "",
    "\u200b": "",
    "\ufeff": "",
}

# Contact detail patterns, in the order they are applied.
EMAIL = f"(?<!{NON_SPACE}){NON_SPACE}+@{NON_SPACE}+"
LINK = f"https?://{NON_SPACE}+"
PHONE = rf"\+?{DIGIT}[{DIGIT}\-{SPACE_CHARS}()]{{6,}}{DIGIT}"

# List the characters explicitly: Java's regex engine checks them in one lookup, but checks ranges sequentially.
_TERM = f"[{ascii_lowercase}{digits}]{{2,}}"
_REPLACEMENT_CHAR = "\ufffd"
_SINGLE_BYTE_CHARSET = "ISO-8859-1"


def find_all(text: Column | str, pattern: str, group: int = 0) -> Column:
    """Return all non-overlapping matches of ``pattern``, from left to right."""
    return regexp_extract_all(text, lit(pattern), group)


def strip(text: Column | str, also: str = "") -> Column:
    """Trim Unicode whitespace and any characters in ``also`` from both ends."""
    return btrim(text, lit(WHITE_SPACE_TEXT + also))


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def decode_plain_text(content: Column) -> Column:
    """Decode bytes as UTF-8, dropping invalid bytes and converting CRLF and CR to LF.

    Spark replaces invalid bytes with U+FFFD. The input is first split on any U+FFFD it already
    contains, so that only the replacement characters inserted by Spark are removed.
    """

    def drop_invalid_bytes(segment: Column) -> Column:
        decoded = make_valid_utf8(encode(segment, _SINGLE_BYTE_CHARSET).cast("string"))
        return replace(decoded, lit(_REPLACEMENT_CHAR))

    segments = split(
        decode(content, _SINGLE_BYTE_CHARSET),
        _REPLACEMENT_CHAR.encode().decode(_SINGLE_BYTE_CHARSET),
    )
    repaired = array_join(transform(segments, drop_invalid_bytes), _REPLACEMENT_CHAR)
    return regexp_replace(
        coalesce(try_validate_utf8(content.cast("string")), repaired), r"\r\n?", "\n"
    )


def join_fields(*fields: Column | str) -> Column:
    """Concatenate text fields with single spaces, treating nulls as empty strings so their separators remain."""
    return concat_ws(" ", *map(or_empty, fields))


def normalize(text: Column | str) -> Column:
    """Lowercase the text and reduce it to runs of a-z and 0-9 separated by single spaces."""
    return trim(regexp_replace(lower(or_empty(text)), "[^a-z0-9]+", " "))


def terms(text: Column | str) -> Column:
    """Tokenise text for term weighting into lowercased runs of two or more ASCII letters or digits."""
    return find_all(lower(text), _TERM)


def count_sorted_terms(sorted_terms: Column) -> Column:
    """Run-length encode a sorted array column into ``term, term_count`` structs."""
    size = F.size(sorted_terms)
    run_ends = F.filter(
        sequence(lit(1), size),
        lambda end: ~get(sorted_terms, end).eqNullSafe(sorted_terms[end - 1]),
    )

    def encode_runs(ends: Column) -> Column:
        def encode_run(end: Column, index: Column) -> Column:
            length = end - zeroifnull(get(ends, index - 1))
            return struct(
                sorted_terms[end - 1].alias("term"),
                length.cast("bigint").alias("term_count"),
            )

        return transform(ends, encode_run)

    # Wrap run_ends in a single-element array so that it is evaluated once instead of once per run.
    return when(size > 0, flatten(transform(array(run_ends), encode_runs))).otherwise(
        array()
    )


def words(text: Column | str) -> Column:
    """Extract words, defined as maximal runs of Unicode letters, numbers and underscores."""
    return find_all(text, f"{WORD}+")


def word_count(text: Column | str) -> Column:
    """Count the :func:`words` in the text."""
    return F.size(words(text)).cast("bigint")


def repair_unicode(text: Column | str) -> Column:
    """Apply NFKC normalisation, expand ligatures and remove invisible characters. Null becomes ``''``.

    Spark has no NFKC function but bundles ICU, so calling ICU directly keeps the data in the JVM.
    """
    use_compatibility = lit(True)
    repaired = java_method(
        lit("com.ibm.icu.text.Normalizer"),
        lit("compose"),
        or_empty(text),
        use_compatibility,
    )
    for character, replacement in CHAR_REPLACEMENTS.items():
        repaired = replace(repaired, lit(character), lit(replacement))
    return repaired


def unwrap_hyphens(text: Column | str) -> Column:
    """Rejoin hyphenated words that were split across lines, keeping the hyphen.

    Matches do not overlap: the letter that ends one match cannot start the next.
    """
    return regexp_replace(
        text, rf"-(?<={WHOLE_WORD_CHAR}-)(?<!\G-){SPACE}*\n({WORD})", "-$1"
    )


def strip_contacts(text: Column | str) -> Column:
    """Replace each email address, URL and phone-like number (including year ranges) with a space."""

    def strip_emails_and_urls(line: Column) -> Column:
        stripped = regexp_replace(regexp_replace(line, EMAIL, " "), LINK, " ")
        return when(line.contains("@") | line.contains("://"), stripped).otherwise(line)

    # Emails and URLs never span lines, so most lines can skip those regexes. Phone numbers can span lines.
    return regexp_replace(
        array_join(transform(split(text, "\n"), strip_emails_and_urls), "\n"),
        PHONE,
        " ",
    )


def keep_prose_lines(text: Column | str) -> Column:
    """Keep lines that contain a lowercase ASCII letter, which drops blank lines and all-caps headings."""
    return array_join(
        F.filter(split(text, LINE_BREAK), lambda line: line.rlike("[a-z]")), "\n"
    )


def clean_for_checking(text: Column | str, unwrap: bool = True) -> Column:
    """Apply the full cleaning pipeline that prepares a CV for spelling and grammar checks."""
    repaired = repair_unicode(text)
    return keep_prose_lines(
        strip_contacts(unwrap_hyphens(repaired) if unwrap else repaired)
    )
