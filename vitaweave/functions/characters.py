r"""Unicode character classes for Java regular expressions, where ``\w``, ``\s`` and ``\d`` are ASCII-only."""

WORD_CHARS = r"\p{L}\p{N}_"
WORD = f"[{WORD_CHARS}]"
NON_WORD = f"[^{WORD_CHARS}]"
DIGIT = r"\p{Nd}"

# Java lookbehind only operates on whole code points if the pattern contains a character above U+FFFF.
# U+10400 is already a letter, so adding it does not change what the class matches.
WHOLE_WORD_CHAR = f"[{WORD_CHARS}\U00010400]"
WORD_START = f"(?<!{WHOLE_WORD_CHAR})"
AFTER_WORD = f"(?<={WHOLE_WORD_CHAR})"
WORD_END = f"(?!{WORD})"

# All characters with the Unicode White_Space property, as a literal string and as a character class.
WHITE_SPACE_TEXT = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
WHITE_SPACE = r"[\t-\r\x85\p{Z}]"

# Whitespace plus the four information separators (U+001C to U+001F), which also delimit extracted text.
SPACE_CHARS = r"\t-\r\x1c-\x1f\x85\p{Z}"
SPACE = f"[{SPACE_CHARS}]"
NON_SPACE = f"[^{SPACE_CHARS}]"

LINE_BREAK = r"[\n\x0b\x0c\r\x1c\x1d\x1e\x85\x{2028}-\x{2029}]"
