"""Rule-based detection of person names from their form and context.

Every sequence of capitalised words, initials and particles is a candidate. Candidates are scored
on their content and surrounding text, and are classified as names if they reach a threshold. The
list of given names is only one of the signals. Patterns are Java regular expressions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Common given names, one list per script (Latin, Cyrillic, Greek) and gender (female, then male).
GIVEN_NAMES = [
    names.split()
    for names in (
        """Alice Anna Barbara Camille Carmen Charlotte Claire Elizabeth Emily Emma Fatima Hannah
        Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lucía Margaret Maria Marie Mary María
        Olivia Patricia Priya Sabine Sarah Sophie Susan Ursula""",
        """Ahmed Antonio Carlos Charles Daniel David François George Hans Jacques James Javier John
        Joseph José Juan Jürgen Klaus Luis Matthew Michael Miguel Mohammed Paul Peter Pierre Rahul
        Richard Robert Stefan Steven Thomas William Wolfgang""",
        "Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
        "Александр Алексей Андрей Владимир Дмитрий Иван Максим Михаил Николай Павел Пётр Сергей",
        "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Μαρία Σοφία",
        "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος",
    )
]
# Typical suffixes of female given names.
FEMININE_ENDING = r"(?:[aáаяαηάή]|ah|ie|ine|ette|elle|een|lyn|beth|[cl]y)\z"

# Honorifics in English, German, French and Spanish.
_FEMALE_TITLES = "Mrs|Ms|Miss|Lady|Frau|Madame|Mme|Mlle|Señora|Sra"
_MALE_TITLES = "Mr|Sir|Lord|Herrn?|Monsieur|Señor|Sr"
_ACADEMIC_TITLES = "Dr|Doctor|Prof|Professor"
_ABBREVIATED_TITLE = r"(?:Mrs?|Ms|Mme|Mlle|Sra?|Dr|Prof)\."
_TITLE = (
    rf"\b(?:{_FEMALE_TITLES}|{_MALE_TITLES}|{_ACADEMIC_TITLES}|{_ABBREVIATED_TITLE}) "
)
# Capitalised words that are not treated as names unless preceded by a title.
_STOP_WORDS = """A About After All Also Although An And Another Any As Ask At Because Before Both But By
    Call Can Contact Dear Did Do Does Each Every For From Had Has Have He Hello Her Here Hi His How
    However If In Is It Its Later Many Meanwhile Meet Most My No Not Now Of On Once One Only Or Our
    Please She Since So Some Such Thank Thanks That The Their Then There These They This Those To
    Today Tomorrow Under Unless Until Was We What When Where Which While Who Why With Without Yes
    Yesterday You Your Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February
    March July September October November December Das Der Die Ein Eine Hallo Liebe Lieber Und
    Bonjour Cher Chère Et Les Un Une Estimada Estimado Hola Las Los Una""".split()
_PARTICLE = "al|bin|da|de|del|della|den|der|di|do|dos|du|el|la|le|ten|ter|van|von|zu"
# Words indicating that a candidate is an organisation, a location, a work or a job title.
_NON_PERSON_WORDS = """Academy Act Agency Agreement Airport Association Avenue Award Bank Bay Board Bridge
    Center Centre Church City Club Code College Commission Committee Commons Company Conference Corp
    Corporation Council County Court Day Department Director East Edition Engineer Error Foundation
    General Group Guide Hospital Hotel House Inc Institute International Island Kingdom Lake Library
    Licence License Ltd Manager Ministry Mount Museum National Network New North Ocean Office
    Officer Party Policy Press Project Public Republic River Road Saint San School Server Service
    Services Society Software South Square State States Station Street System Systems Team Union
    United University Valley Version War West World""".split()

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_CAPITALISED = r"(?:\p{Lu}['’])?\p{Lu}[\p{Ll}\p{M}]++(?:-?\p{Lu}[\p{Ll}\p{M}]++)*+"
_WORD = rf"(?!{_TITLE})(?:(?<={_TITLE})|(?!(?:{'|'.join(_STOP_WORDS)}){_END})){_CAPITALISED}{_END}"
_INITIALS = r"(?:(?<!\b\p{Lu}\. ?)(?:\p{Lu}\. ?)++)?"
_INTRODUCTION = (
    r"\b(?:Dear|Hello|Hi|Lieber?|Ch[eè]re?|Estimad[oa]|[Mm]y name is) "
    r"|\b(?:[Rr]egards|Sincerely),\s+"
)

# Match a single candidate name word or initial, and a full sequence of them.
NAME_PART = rf"(?=\p{{Lu}}){_START}(?:{_WORD}|\p{{Lu}}(?=\. ?\p{{Lu}}))"
NAME_SEQUENCE = rf"(?=\p{{Lu}}){_START}{_INITIALS}{_WORD}(?: (?:(?:{_PARTICLE}) )*+{_INITIALS}{_WORD})*+"
# A text that matches none of these has no candidate that could be classified as a name.
_PREFILTER_PATTERNS = (
    rf"\p{{Lu}}(?:[\p{{Ll}}\p{{M}}]++ (?:(?:{_PARTICLE}) )*+|\. ?)\p{{Lu}}",
    rf"{_ABBREVIATED_TITLE} \p{{Lu}}",
)
_PREFILTER_PHRASES = ("y name is", "egards,", "Sincerely,")

CONTEXT_CHARACTERS = 32
MIN_EVIDENCE = 2
_MULTI_WORD_CANDIDATE = r"⟦[^⟧ ]*+ [^⟧]*"
# (weight, pattern) scoring rules, matched against `context⟦candidate⟧context`.
EVIDENCE_RULES = [
    (6, rf"{_TITLE}⟦"),
    (2, rf"(?:{_INTRODUCTION})⟦"),
    (4, rf"⟦(?:{'|'.join(name for names in GIVEN_NAMES for name in names)}) "),
    (2, r"⟦[^⟧]*\p{Ll} \p{Lu}\."),
    (1, rf"{_MULTI_WORD_CANDIDATE}⟧"),
    (1, rf"(?:[\p{{Ll}},;:] |\(){_MULTI_WORD_CANDIDATE}⟧"),
    (
        1,
        rf"{_MULTI_WORD_CANDIDATE}(?:son|sen|mann?|berg|stein|ez|ova?|sk[iya]|i[cć]|[ое]ва?|ина?|ος|ου)⟧",
    ),
    (1, rf"{_MULTI_WORD_CANDIDATE}⟧(?:['’]s\b|, (?:\d|who)| [<(]| \p{{Ll}}+ed\b)"),
    (
        1,
        rf"{_MULTI_WORD_CANDIDATE}⟧ (?:and|gave|had|has|is|met|said|says|told|took|was|who|will|won|wrote)\b",
    ),
    (-2, r"\b(?:[Aa]n?|[Tt]he|[Tt]his|[Aa]t|[Ii]n) ⟦"),
    (-4, rf"⟦(?:[^⟧]* )?(?:{'|'.join(_NON_PERSON_WORDS)})[ ⟧]"),
    (-2, r"⟦(?:\p{Lu}\p{Ll}++ ){4}"),
    (-9, r"⟦(\p{L}++) \1⟧"),
]


def may_contain_names(text: Column) -> Column:
    """Return a cheap prefilter that is true whenever `detect_person_names` would find a name."""
    conditions = [
        *map(text.contains, _PREFILTER_PHRASES),
        *map(text.rlike, _PREFILTER_PATTERNS),
    ]
    return F.greatest(*conditions)


def extract_name_candidates(text: Column) -> Column:
    """Extract each candidate name as `run`, with the context `before` and `after` it."""
    gaps = F.split(text, NAME_SEQUENCE)
    context_width = F.lit(CONTEXT_CHARACTERS)
    following_gaps = F.filter(gaps, lambda _, index: index > 0)
    return F.arrays_zip(
        F.transform(gaps, lambda gap: F.right(gap, context_width)).alias("before"),
        F.regexp_extract_all(text, F.lit(NAME_SEQUENCE), 0).alias("run"),
        F.transform(following_gaps, lambda gap: F.left(gap, context_width)).alias(
            "after"
        ),
    )


def detect_person_names(candidates: DataFrame, key_column: str) -> DataFrame:
    """Score rows from `extract_name_candidates` and return each text's name words and initials.

    Returns one row per `key_column` and `mention`, with `is_given` (false for a family name) and
    `feminine` (occurrences with a female title minus occurrences with a male title).
    """
    context = F.format_string("%s⟦%s⟧%s", "before", "run", "after")
    score = sum(
        context.rlike(pattern).cast("int") * weight
        for weight, pattern in EVIDENCE_RULES
    )
    has_female_title, has_male_title = (
        F.col("before")
        .rlike(rf"\b(?:{titles})\.? (?:(?:{_ACADEMIC_TITLES})\.? )*\z")
        .cast("int")
        for titles in (_FEMALE_TITLES, _MALE_TITLES)
    )
    parts = F.regexp_extract_all("run", F.lit(rf"{_CAPITALISED}|\p{{Lu}}"), 0)
    person_names = candidates.filter(
        F.isnotnull("run") & (score >= MIN_EVIDENCE)
    ).select(
        key_column,
        (has_female_title - has_male_title).alias("feminine"),
        # The last word is the family name, unless it is the only one and has no title.
        F.when(
            (F.size(parts) > 1) | F.col("before").rlike(rf"{_TITLE}\z"),
            F.size(parts) - 1,
        ),
        parts,
    )
    person_names = person_names.toDF(key_column, "feminine", "family", "parts")
    words = person_names.select(
        key_column, "feminine", "family", F.posexplode("parts").alias("part", "mention")
    )
    return words.groupBy(key_column, "mention").agg(
        F.some(~F.equal_null("part", "family")).alias("is_given"),
        F.sum("feminine").alias("feminine"),
    )
