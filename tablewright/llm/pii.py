"""Replacing personal data by surrogates that look like the real thing.

Mentions are reduced to entities, so that `+1 (212) 555-0100` and `212.555.0100` are one number.
Each entity draws a surrogate from a keyed hash, and draws again while that is taken by another
entity or is itself real. The surrogate is then written in the format of every mention. Throughout
the corpus, what was the same therefore stays the same, and what differed stays different.

Everything here is a built-in expression.
"""

import hmac
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import collection_literal, quoted
from tablewright.llm import pii_names as names
from tablewright.llm import pii_rules as rules
from tablewright.operators.joins import null_safe_join
from tablewright.scratch import materialize, materialized

_FORMAT_PRESERVING_ATTEMPTS = 6
_MAX_SURROGATE_ATTEMPTS = 64
_ENTITY_KEYS = ["kind", "value"]

_STRUCTURED_PII_PATTERNS = (
    rules.LABELLED_SECRET,
    rules.BEARER_TOKEN,
    rules.EMAIL.shape,
    rules.NUMBER_OR_KEY,
)
# Group 1 holds the words that may be names. No mention begins inside or at the end of a word in
# small letters, and ruling that out first passes over most places in a text.
MENTION_PATTERN = (
    f"(?!(?<=[a-z])[a-z ])(?:{'|'.join(_STRUCTURED_PII_PATTERNS)}|({names.NAME_PART}))"
)


def _case_when(cases: Iterable[tuple[Column, object]], otherwise: object) -> Column:
    return reduce(lambda chain, case: chain.when(*case), cases, F).otherwise(otherwise)


def _may_contain_pii(text: Column) -> Column:
    return (
        (text.contains("@") & text.rlike(rules.EMAIL.shape))
        | (
            (text.contains("=") | text.contains(":"))
            & text.rlike(rules.LABELLED_SECRET)
        )
        | (text.contains(rules.BEARER_PREFIX) & text.rlike(rules.BEARER_TOKEN))
        | (text.rlike(r"[\d_]|AKIA|sk-|::") & text.rlike(rules.NUMBER_OR_KEY))
        | names.may_contain_names(text)
    )


def _classify_mentions(found: DataFrame) -> DataFrame:
    """Each `mention` of each text with its `place` and `kind`; null for a word that is no name.

    The names by which a text introduces people are names wherever else they stand in it.
    """
    mention = F.col("mention")
    people = names.detect_person_names(
        found.select("number", F.inline("runs")), "number"
    )
    places = found.select("number", F.posexplode(F.arrays_zip("mentions", "words")))
    places = places.selectExpr(
        "number", "pos AS place", "col.mentions AS mention", "col.words"
    )
    name = F.when(F.col("is_given"), rules.GIVEN_NAME.name).otherwise(
        rules.FAMILY_NAME.name
    )
    cases = [
        (F.col("words") != "", F.when(F.isnotnull("is_given"), name)),
        *(
            (mention.rlike(rf"(?s)\A(?:{one.shape})\z"), one.name)
            for one in rules.ENTITY_TYPES
        ),
    ]
    typed = places.join(people, ["number", "mention"], "left")
    return typed.withColumn("kind", _case_when(cases, None)).drop("words", "is_given")


def _parse_mentions(typed: DataFrame) -> DataFrame:
    """Give each `mention` its `head`, `core` and `tail`, and the `value` that it names."""
    kind = F.col("kind")

    def part(group: int) -> Column:
        cases = (
            (
                kind == one.name,
                F.regexp_extract("mention", rf"(?s)\A{one.parts}\z", group),
            )
            for one in rules.ENTITY_TYPES
        )
        return _case_when(cases, "")

    numeric = kind.isin([one.name for one in rules.ENTITY_TYPES if one.numeric])
    value = F.when(numeric, F.regexp_replace("core", r"\D", "")).otherwise(
        F.lower("core")
    )
    split = typed.withColumns({"head": part(1), "core": part(2), "tail": part(3)})
    return split.withColumns({"numeric": numeric, "value": value})


def _scramble_characters(
    value: Column, seed: Column, alphabets: Sequence[tuple[str, str]]
) -> Column:
    """Swap each character for one of its class: a digit, or a vowel or consonant of a script."""

    def swap(char: Column, place: Column) -> Column:
        def pick(letters: str) -> Column:
            index = F.pmod(F.xxhash64(seed, place), F.lit(len(letters))).cast("int")
            return F.substring(F.lit(letters), index + 1, 1)

        return _case_when(
            ((char.rlike(kind), pick(letters)) for kind, letters in alphabets), char
        )

    return F.array_join(F.transform(F.split(value, ""), swap), "")


def _luhn_sum(digits: Column) -> Column:
    doubled = collection_literal([0, 2, 4, 6, 8, 1, 3, 5, 7, 9], "array<int>")
    values = F.transform(
        F.split(F.reverse(digits), "").cast("array<int>"),
        lambda digit, place: F.when(place % 2 == 0, digit).otherwise(doubled[digit]),
    )
    return F.aggregate(values, F.lit(0), lambda total, value: total + value)


def _add_iban_check_digits(value: Column, digits: Column) -> Column:
    """`digits` with two check digits in front that pass the IBAN test if those of `value` do."""

    def remainder(number: Column) -> Column:
        # The test reads six digits, for the country and the check, after those of the account.
        return (F.substr(number, F.lit(3)).try_cast("decimal(38, 0)") % 97).cast(
            "int"
        ) * 10**6

    check = (
        F.left(value, F.lit(2)).try_cast("int") + remainder(value) - remainder(digits)
    )
    return F.format_string(
        "%02d%s", F.pmod(check - 2, F.lit(97)) + 2, F.substr(digits, F.lit(3))
    )


def _generate_given_name(shape: Column, seed: Column) -> Column:
    """A made-up name as long as `shape`, of the gender that titles gave it or else its ending."""
    votes = F.col("feminine")
    is_feminine = (votes > 0) | (votes == 0) & F.col("value").rlike(
        names.FEMININE_ENDING
    )

    def form(syllable: str, feminine: str, masculine: str) -> Column:
        ending = F.when(is_feminine, feminine).otherwise(masculine)
        letters = F.greatest(F.length(shape) - F.length(ending), F.lit(1))
        return F.array(F.right(F.repeat(F.lit(syllable), letters), letters), ending)

    forms = (
        (shape.rlike(script), form(*own)) for script, *own in rules.GIVEN_NAME_FORMS
    )
    chosen = _case_when(forms, F.array(shape, F.lit("")))
    return F.concat(_scramble_characters(chosen[0], seed, rules.ALPHABETS), chosen[1])


def _split_words_and_separators(text: Column | str) -> Column:
    return F.regexp_extract_all(text, F.lit(r"\p{L}++|\P{L}++"), 0)


def _build_email_surrogate(value: Column, scrambled: Column) -> Column:
    """A `scrambled` e-mail address, but with the surrogates of its `owner` for that one's names."""
    parts = map(_split_words_and_separators, (value, scrambled))
    owner = F.col("owner")
    return F.array_join(
        F.zip_with(*parts, lambda old, new: F.coalesce(owner[old], new)), ""
    )


def _generate_candidate_surrogates(
    entities: DataFrame, key: str, attempt: int
) -> DataFrame:
    """Add a `surrogate` to each `kind` and `value`.

    A format can be so short that the corpus uses it up, so late attempts are longer.
    """
    kind = F.col("kind")
    value = F.col("value")
    seed = F.col("seed")
    last = F.coalesce(
        F.regexp_substr(F.right(value, F.lit(1)), F.lit(r"[\p{L}\d]")), F.lit("0")
    )
    extra = F.repeat(last, max(attempt + 1 - _FORMAT_PRESERVING_ATTEMPTS, 0))
    shape = F.concat(value, extra)
    letters = _scramble_characters(shape, seed, rules.ALPHABETS)
    digits = _scramble_characters(shape, seed, rules.HEX_ALPHABETS)
    # A card keeps the digit that names its network, and a valid check digit stays valid.
    body = F.concat(F.left(value, F.lit(1)), F.substr(digits, F.lit(3)))
    check = F.pmod(_luhn_sum(value) - _luhn_sum(F.concat(body, F.lit("0"))), F.lit(10))
    octets = (
        F.pmod(F.xxhash64(seed, F.lit(n)), F.lit(254 if n else 223)) + 1
        for n in range(4)
    )
    cases = [
        (kind == rules.CARD.name, F.concat(body, check.cast("string"))),
        (kind == rules.IBAN.name, _add_iban_check_digits(value, digits)),
        (kind == rules.IPV4.name, F.format_string("%d.%d.%d.%d", *octets)),
        (kind == rules.GIVEN_NAME.name, _generate_given_name(shape, seed)),
        (kind == rules.EMAIL.name, _build_email_surrogate(value, letters)),
        ((kind != rules.FAMILY_NAME.name) & value.rlike("^[0-9a-f:-]+$"), digits),
        (
            kind == rules.SECRET.name,
            _scramble_characters(shape, seed, rules.SECRET_ALPHABETS),
        ),
    ]
    surrogate = _case_when(cases, letters)

    inner, outer = (
        hmac.digest(key.encode(), f"{n}/{attempt}".encode(), "sha256") for n in "io"
    )
    keyed = F.sha2(F.concat_ws("/", F.lit(inner.hex()), kind, value), 256)
    seeded = entities.withColumn(
        "seed", F.sha2(F.concat(F.lit(outer.hex()), keyed), 256)
    )
    return seeded.select("kind", "value", surrogate.alias("surrogate"))


def _build_given_name_mapping(key: str) -> dict[str, str]:
    """Each listed given name or initial, and its successor in a keyed ring of its own list."""
    swaps = {}
    for listed in (*names.GIVEN_NAMES, *rules.INITIALS):
        ring = sorted(
            listed, key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        swaps |= {
            old.lower(): new.lower() for old, new in zip(ring, ring[1:] + ring[:1])
        }
    return swaps


@materialized
def _assign_unique_surrogates(
    pending: DataFrame, key: str, reserved: DataFrame
) -> DataFrame:
    """A `surrogate` for each stored `kind` and `value`, that is not real, `reserved` or another's.

    Of the values that draw one surrogate in the same attempt, the smallest keeps it.
    """
    settled = pending.selectExpr(*_ENTITY_KEYS, "value AS surrogate").limit(0)
    taken = pending.select(*_ENTITY_KEYS).union(reserved).toDF("kind", "surrogate")
    for attempt in range(_MAX_SURROGATE_ATTEMPTS):
        if pending.isEmpty():
            return settled
        free = _generate_candidate_surrogates(pending, key, attempt).join(
            taken, ["kind", "surrogate"], "left_anti"
        )
        won = materialize(
            free.groupBy("kind", "surrogate").agg(F.min("value").alias("value"))
        )
        pending = materialize(pending.join(won, _ENTITY_KEYS, "left_anti"))
        settled = settled.unionByName(won)
        taken = taken.union(won.drop("value"))
    raise RuntimeError(
        "The corpus holds too many IPv4 addresses to give each an unused one."
    )


def _with_email_owners(entities: DataFrame, named: DataFrame) -> DataFrame:
    """Give each e-mail address the `owner`: a map from the names in it to their surrogates."""
    spellings = named.groupBy(F.lower("mention").alias("word")).agg(
        F.min_by(F.concat("surrogate", "tail"), "kind").alias("as_family"),
        F.max_by(F.concat("surrogate", "tail"), "kind").alias("as_given"),
    )
    own = F.array_distinct(
        _split_words_and_separators(F.substring_index("value", "@", 1))
    )
    addresses = entities.filter(F.col("kind") == rules.EMAIL.name)
    words = addresses.select(*_ENTITY_KEYS, F.posexplode(own).alias("part", "word"))
    surrogate = F.when(F.col("part") == 0, F.col("as_given")).otherwise(
        F.col("as_family")
    )
    owner = F.map_from_entries(F.collect_list(F.struct("word", surrogate))).alias(
        "owner"
    )
    owners = (
        null_safe_join(words, spellings, ["word"], "inner")
        .groupBy(*_ENTITY_KEYS)
        .agg(owner)
    )
    return entities.drop("owner").join(owners, _ENTITY_KEYS, "left")


def _build_surrogate_table(mentions: DataFrame, key: str) -> DataFrame:
    """A `surrogate` for each `kind` and `value`. Names come first, since addresses use them."""
    entities = mentions.groupBy(*_ENTITY_KEYS).agg(F.sum("feminine").alias("feminine"))
    entities = materialize(
        entities.withColumn("owner", collection_literal({}, "map<string, string>"))
    )
    swaps = collection_literal(_build_given_name_mapping(key), "map<string, string>")
    rings = F.lit(rules.GIVEN_NAME.name).alias("kind"), F.explode(swaps).alias(
        "value", "surrogate"
    )
    listed = mentions.sparkSession.range(1, numPartitions=1).select(*rings)

    is_name = F.col("kind").isin(rules.GIVEN_NAME.name, rules.FAMILY_NAME.name)
    unlisted = entities.filter(is_name).join(listed, _ENTITY_KEYS, "left_anti")
    people = listed.union(
        _assign_unique_surrogates(unlisted, key, listed.select(*_ENTITY_KEYS))
    )
    others = _with_email_owners(
        entities.filter(~is_name),
        null_safe_join(mentions, people, _ENTITY_KEYS, "inner"),
    )
    return people.union(
        _assign_unique_surrogates(
            materialize(others), key, listed.select(*_ENTITY_KEYS)
        )
    )


def _format_surrogate() -> Column:
    """The `surrogate` with the grouping or the capitals of `core`, between `head` and `tail`."""

    def overlaid(template: Column, merge: Callable[[Column, Column], Column]) -> Column:
        return F.array_join(F.zip_with(template, F.split("surrogate", ""), merge), "")

    def in_case_of(old: Column, new: Column) -> Column:
        return F.when(old != F.lower(old), F.upper(new)).otherwise(new)

    grouped = overlaid(
        F.split("core", r"\d"), lambda gap, digit: F.concat_ws("", gap, digit)
    )
    cased = overlaid(F.split("core", ""), in_case_of)
    return F.concat("head", F.when(F.col("numeric"), grouped).otherwise(cased), "tail")


def pseudonymize_pii(docs: DataFrame, key: str) -> DataFrame:
    """Rewrite `text`, and add the number of mentions `n_replaced` and their distinct `kinds`.

    `pii_rules` lists what is found by its shape or label: e-mail and IP addresses, phone, card,
    account and identity numbers, and secrets. `pii_names` finds people. A given name keeps its
    script and gender, and a family name its script and a gendered ending. An address made of names
    is made of their surrogates. Valid card numbers and IBANs stay valid. `n_lengthened` counts the
    mentions whose format the corpus had used up, so that their surrogates are longer.

    The same `key` gives an entity the same surrogate in every run, unless that collides or the
    corpus tells more of its gender or owner. Whoever has the key, or the query plans, can test
    guesses about the originals.

    Texts that cannot hold a mention, null and empty ones included, stay as they are and are not
    shuffled. Texts and mentions may have any length, and take time in proportion to it. No other
    column is read, so ids may be null or repeated.
    """
    text = F.col("text")
    affected = F.coalesce(
        _may_contain_pii(text) & text.rlike(MENTION_PATTERN), F.lit(False)
    )
    found = materialize(
        docs.filter(affected).select(
            F.monotonically_increasing_id().alias("number"),
            F.struct(*map(quoted, docs.columns))
            .withField("text", F.lit(""))
            .alias("row"),
            F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 0).alias("mentions"),
            F.regexp_extract_all(text, F.lit(MENTION_PATTERN), 1).alias("words"),
            F.split(text, MENTION_PATTERN).alias("gaps"),
            F.when(
                names.may_contain_names(text), names.extract_name_candidates(text)
            ).alias("runs"),
        )
    )
    candidates = materialize(_parse_mentions(_classify_mentions(found)))
    mentions = candidates.filter(F.isnotnull("kind"))
    is_longer = (F.col("kind") != rules.IPV4.name) & (
        F.length("surrogate") > F.length("value")
    )
    replaced = null_safe_join(
        mentions, _build_surrogate_table(mentions, key), _ENTITY_KEYS
    ).select(
        "number",
        "place",
        "kind",
        _format_surrogate().alias("text"),
        is_longer.alias("longer"),
    )
    others = candidates.filter(F.isnull("kind"))
    places = replaced.union(
        others.select("number", "place", "kind", "mention", F.lit(False))
    )
    changes = places.groupBy("number").agg(
        F.sort_array(F.collect_list(F.struct("place", "text")))["text"].alias("texts"),
        F.count("kind").alias("n_replaced"),
        F.sort_array(F.collect_set("kind")).alias("kinds"),
        F.count_if("longer").alias("n_lengthened"),
    )

    none = F.lit(0).cast("bigint")
    figures = {
        "n_replaced": none,
        "kinds": F.array().cast("array<string>"),
        "n_lengthened": none,
    }
    pieces = F.zip_with("gaps", "texts", lambda gap, new: F.concat_ws("", gap, new))
    row = F.col("row").withField("text", F.array_join(pieces, ""))
    row = reduce(lambda grown, name: grown.withField(name, F.col(name)), figures, row)
    rewritten = found.join(changes, "number").select(F.inline(F.array(row)))
    return docs.filter(~affected).withColumns(figures).union(rewritten)
