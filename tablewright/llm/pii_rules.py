"""PII detection patterns and the alphabets used to generate surrogates.

Patterns are Java regular expressions.
"""

from dataclasses import dataclass

# Family name suffixes that indicate gender.
_GENDERED_ENDING = "ov[aá]?|eva?|sk[iyaá]|[ое]ва?|ина?|ский|ская|ος|ου|ης|η"


def _character_range(first: str, count: int) -> str:
    return "".join(chr(ord(first) + offset) for offset in range(count))


# (character class, replacement alphabet) pairs. The first matching class is used.
ALPHABETS = [
    (r"\p{N}", "0123456789"),
    ("[aeiouà-æè-ïò-öø-ü]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghjklmnprstvwz"),
    ("[аеёиоуыэюя]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстфх"),
    ("[αεηιουωάέήίόύώ]", "αεηιοω"),
    (r"\p{IsGreek}", "βγδζθκλμνπρτφχ"),
    (r"\p{IsHebrew}", _character_range("\u05d0", 27)),
    (r"\p{IsArabic}", _character_range("\u0627", 20)),
    (r"\p{IsDevanagari}", _character_range("\u0915", 37)),
    (r"\p{IsThai}", _character_range("\u0e01", 46)),
    (r"\p{IsHiragana}", _character_range("\u304b", 70)),
    (r"\p{IsKatakana}", _character_range("\u30ab", 70)),
    (r"\p{IsHan}", _character_range("\u4e00", 200)),
    (r"\p{IsHangul}", _character_range("\uac00", 200)),
    (r"\p{L}", "bcdfghjklmnprstvwz"),
]
HEX_ALPHABETS = [("[0-9]", "0123456789"), ("[a-f]", "abcdef")]
SECRET_ALPHABETS = [("[!#$%&*?@^~]", "!#$%&*?@^~"), *ALPHABETS]
# Per-script alphabets used to replace initials.
INITIALS = [
    _character_range("a", 26),
    "абвгдежзиклмнопрстуфхцчшэюя",
    "αβγδεζηθικλμνξοπρστυφχψω",
]
# Templates for synthetic names: (script, vowel-consonant pair, feminine suffix, masculine suffix).
GIVEN_NAME_FORMS = [
    (r"\p{IsLatin}", "ab", "a", "o"),
    (r"\p{IsCyrillic}", "аб", "а", "ий"),
    (r"\p{IsGreek}", "αβ", "α", "ος"),
]


@dataclass(frozen=True)
class EntityType:
    """A PII entity type, matched by the regex in `shape`.

    `parts` splits a mention into a preserved prefix (head), the core to replace and a preserved
    suffix (tail). A `numeric` core is identified by its digits alone, ignoring separators.
    """

    name: str
    shape: str
    parts: str = "()(.*)()"
    numeric: bool = False


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUP = "[0-9A-Fa-f]{1,4}"

# The local part uses either cased or uncased letters, never both, because text in an uncased
# script can adjoin an address without a space.
_LOCAL_PART = (
    r"(?<![\p{LC}\p{N}._%+-])[\p{LC}\p{N}._%+-]++|(?<!\p{Lo})\p{Lo}++[\d._-]*+"
)
EMAIL = EntityType(
    "email",
    rf"(?:{_LOCAL_PART})@[\p{{L}}\p{{N}}][\p{{L}}\p{{N}}.-]*\.\p{{L}}{{2,}}+",
    parts=r"([.%+-]*+)(.*)(\.\p{L}+)",
)
IPV4 = EntityType("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)")
IPV6 = EntityType(
    "ipv6",
    rf"(?:{_HEX_GROUP}:){{7}}{_HEX_GROUP}|(?:{_HEX_GROUP}:){{2,6}}(?::{_HEX_GROUP}){{1,5}}"
    rf"|(?i:fe80):(?::{_HEX_GROUP}){{1,4}}",
)
NATIONAL_ID = EntityType("national_id", r"\d{3}-\d{2}-\d{4}", numeric=True)
CARD = EntityType(
    "card",
    r"(?<!\d\.)(?:\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5})",
    numeric=True,
)
IBAN = EntityType(
    "iban",
    r"[A-Z]{2}\d\d ?[A-Z\d]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    numeric=True,
)
PHONE = EntityType(
    "phone",
    r"(?:\+\d{1,3}[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
    r"|\+[1-9](?:[ .-]?\d){7,14}|(?<!\d[ .])0[1-9](?:[ .]\d\d){4}(?![ .]\d)",
    parts=r"(\+\d{1,3}(?=\D)|\+?1(?=(?:\D*\d){10}$)|\+\d\d|)(.*)()",
    numeric=True,
)
# Access keys identified by a well-known prefix, which is preserved.
ACCESS_KEY = EntityType(
    "access_key",
    r"AKIA[A-Z\d]{16}|gh[pousr]_[A-Za-z\d]{36,}+|sk[-_][\w-]{20,}+",
    parts="(AKIA|gh._|sk.)(.*)()",
)
STANDALONE_ENTITY_TYPES = [IPV4, IPV6, NATIONAL_ID, CARD, IBAN, PHONE, ACCESS_KEY]

# Names and secrets are detected from context, so their patterns match anything.
GIVEN_NAME = EntityType("given_name", ".+")
FAMILY_NAME = EntityType(
    "family_name", ".+", parts=f"()(.{{2,}}?)({_GENDERED_ENDING}|)"
)
SECRET = EntityType("secret", ".+")

# Any value assigned to a password label is a secret. The other labels also occur in ordinary prose
# and code, so their values must be long or contain a digit.
_SECRET_LABELS = {
    "(?i:password|passwd|passphrase|pwd)": "",
    "(?i:token|secret|(?:api|access|secret|private)[_ -]?key)": r"(?=\S{20}|(?=\S{6})\S*\d)",
}
_ASSIGNMENT = """["']? ?[:=] ?"""
# Match up to the next whitespace, excluding trailing punctuation from the enclosing prose or code.
_UNQUOTED_VALUE = r"""(?![\s"'=])\S*[^\s.,;)\]}"']"""
_VALUE_PATTERNS_BY_QUOTE = {
    '"': r'(?:[^"\\\n]|\\.)++',
    "'": r"(?:[^'\\\n]|\\.)++",
    "": _UNQUOTED_VALUE,
}
LABELLED_SECRET = r"""(?<=[:="']|[:=] )(?:{})""".format(
    "|".join(
        f"(?<={label}{_ASSIGNMENT}{quote}){lookahead}{value_pattern}"
        for label, lookahead in _SECRET_LABELS.items()
        for quote, value_pattern in _VALUE_PATTERNS_BY_QUOTE.items()
    )
)
# The token in an HTTP authorization header.
BEARER_PREFIX = "Bearer "
BEARER_TOKEN = rf"(?<={BEARER_PREFIX})(?=[\w+/-]{{20}}|(?=[\w+/-]{{8}})[\w+/-]*\d)[\w+/.~-]*[\w+/~-]"

# Cheap prefix check for `STANDALONE_ENTITY_TYPES`, to avoid trying every pattern on every word.
_START_LOOKAHEAD = r"(?=[\d+(]|[A-Z][A-Z\d]|[A-Fa-f]{1,4}[\d:]|gh._|sk[-_])"
_STANDALONE_PATTERN = "|".join(
    entity_type.shape for entity_type in STANDALONE_ENTITY_TYPES
)
# Chinese, Japanese and Thai are written without spaces, so uncased letters may adjoin a number.
NUMBER_OR_KEY = rf"(?<![\p{{LC}}\p{{N}}]){_START_LOOKAHEAD}(?:{_STANDALONE_PATTERN})(?![\p{{LC}}\p{{N}}])"

# Order matters: a non-name mention is classified as the first type whose pattern matches.
ENTITY_TYPES = [EMAIL, *STANDALONE_ENTITY_TYPES, SECRET, GIVEN_NAME, FAMILY_NAME]
