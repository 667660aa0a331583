"""String helpers for whitespace, tokenization, missing values and tag lists."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TAG_SEPARATOR = ", "

# Missing-value markers that spreadsheets and data tools write to CSV files.
MISSING_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

# Matches a letter, digit or underscore. U+20000 is already a letter, but is listed because Java
# lookbehind only steps by full code points if the pattern contains a character above U+FFFF.
WORD_CHARACTER = "[\\p{L}\\p{N}_\U00020000]"

# The characters with the Unicode property White_Space.
_WHITE_SPACE = (
    " \t\n\v\f\r\x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Letters that match an ASCII letter case-insensitively, but that `lower` does not map to it.
_CASE_VARIANTS = {"İ": "i", "ı": "i", "ſ": "s"}


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace. Spark's `trim` removes only plain spaces."""
    return F.btrim(text, F.lit(_WHITE_SPACE))


def drop_trailing_number(text: Column) -> Column:
    """Remove one integer or decimal number at the end of the text or before a final newline."""
    return F.regexp_replace(text, r"(?U)\d(?<!\d\d)\d*+(?:\.\d++)?(?=\n?\z)", "")


def blank_to_null(text: Column) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def null_tokens(text: Column) -> Column:
    """Replace exact matches of `MISSING_TOKENS` with null."""
    return F.when(~text.isin(*MISSING_TOKENS), text)


def fold_case(text: Column) -> Column:
    """Normalize text for case-insensitive matching."""
    for variant, replacement in _CASE_VARIANTS.items():
        text = F.replace(text, F.lit(variant), F.lit(replacement))
    return F.lower(text)


def split_words(text: Column) -> Column:
    """Split into tokens of letters, digits and underscores. The first and last may be empty."""
    return F.split(text, r"[^\p{L}\p{N}_]+")


def tokenize_name(name: Column) -> Column:
    """Extract lowercase tokens of letters and decimal digits for name matching."""
    return F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{Nd}]+"), 0)


def join_tags(tags: Column) -> Column:
    """Join an array of tags into a string, or return null if there are none."""
    return blank_to_null(F.array_join(tags, TAG_SEPARATOR))


def split_tags(tag_list: Column | str) -> Column:
    """Split the output of `join_tags` back into an array. Null yields an empty array."""
    return F.coalesce(F.split(tag_list, TAG_SEPARATOR), F.array())


def hash_if_long(text: Column) -> Column:
    """Return a key of at most 64 bytes for comparing strings for equality.

    Strings of 64 bytes or more are replaced by their SHA-256 digest to reduce shuffle size.
    """
    return F.when(F.octet_length(text) < 64, text).otherwise(F.sha2(text, 256))


def folder_name(*values: Column | str) -> Column:
    """Build a short, readable, filesystem-safe directory name from `values`.

    The hash suffix distinguishes values with the same slug, and null from the empty string.
    """
    slug = F.regexp_replace(F.concat_ws(" ", *values), "[^A-Za-z0-9]+", "-")
    digest = F.md5(F.to_json(F.array(*values)))
    return F.concat_ws("_", F.substring(slug, 1, 60), digest)
