"""Regular expressions (Java syntax) behind the stylometric features.

Every pattern is handed to Spark as a literal, so the JVM compiles it once per
task and the whole extraction stays inside generated code.
"""

# Characters treated as white space when trimming and tokenising: the Unicode
# White_Space property plus the four information separators U+001C..U+001F.
WHITE_SPACE_CHARS = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
    "\u001c\u001d\u001e\u001f"
)

# The same set as a regex character class body.
_SPACE = r"\p{IsWhite_Space}\x{1C}-\x{1F}"

# A token: a maximal run of characters that are not white space.
TOKEN = rf"[^{_SPACE}]+"

# Sentence terminators: full stop, exclamation mark and the Arabic question mark.
# The ASCII question mark is deliberately not one.
TERMINATORS = r".!\x{061F}"

# A sentence: a body of non-terminators that starts at the text start or right
# after a terminator, plus the whole run of terminators that closes it.  The
# look-behind keeps an unterminated tail from being rescanned at every offset,
# and the possessive body never backtracks.
SENTENCE = rf"(?<![^{TERMINATORS}])[^{TERMINATORS}]++[{TERMINATORS}]+"

# One character of the Arabic block U+0600..U+06FF (letters, marks, digits,
# punctuation and tatweel).
ARABIC = r"[\x{0600}-\x{06FF}]"

# A word character: any letter (tatweel included), any number, or underscore.
# Vowel marks are not word characters.
WORD = r"[\p{L}\p{N}_]"

# A word boundary between a word character and a non-word character or an edge.
BOUNDARY = rf"(?:(?<={WORD})(?!{WORD})|(?<!{WORD})(?={WORD}))"

# An Arabic word with one character repeated three or more times in a row.
ELONGATED = rf"{BOUNDARY}{ARABIC}*?({ARABIC})\1{{2,}}{ARABIC}*{BOUNDARY}"

# An Arabic word ending in alef-noon or yeh-noon, the dual suffixes.
DUAL = rf"{BOUNDARY}{ARABIC}+[\x{{0627}}\x{{064A}}]\x{{0646}}{BOUNDARY}"
