"""Tag free text using keyword rules.

Each text is tokenized once, regardless of the number of rules, and single-word triggers are
matched by lookup. A phrase's regular expression runs only if its first word is present.
"""

import operator
import os
import re
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import collection_literal
from tablewright.functions.text import (
    WORD_CHARACTER,
    fold_case,
    join_tags,
    split_tags,
    split_words,
)
from tablewright.operators.columns import with_columns_no_inline

_WORDS_COL = "_words"

# Spark converts a longer IN list to a hash set, but is slow to search a shorter one.
_MAX_UNHASHED_LIST_SIZE = 10


@dataclass(frozen=True)
class Phrase:
    """A trigger defined by a lowercase regular expression. Alternations must be grouped.

    `first_words` lists every word that a match can start with.
    """

    pattern: str
    first_words: Sequence[str]

    def bounded_pattern(self) -> str:
        """Return the pattern with word boundaries: no adjacent letter, digit or underscore.

        The lookbehind follows the literal prefix so Java's regex engine can skip ahead to it.
        """
        prefix = os.path.commonprefix([self.pattern, *self.first_words])
        suffix = self.pattern[len(prefix) :]
        return f"(?U){prefix}(?<!{WORD_CHARACTER}{prefix}){suffix}(?!{WORD_CHARACTER})"


@dataclass(frozen=True)
class RuleSet:
    """An ordered mapping from labels to the literal strings and phrases that trigger them.

    Triggers are case-insensitive and match whole words. With `first_only`, a text gets the first
    matching label. Otherwise it gets a list of all matching labels, in rule order.
    """

    rules: Mapping[str, Sequence[str | Phrase]]
    first_only: bool = False

    def triggers(self) -> Iterator[tuple[str, str | Phrase]]:
        """Yield (label, trigger) pairs, where each trigger is one lowercase word or a phrase."""
        for label, triggers in self.rules.items():
            for trigger in triggers:
                yield label, (
                    _parse_literal(trigger) if isinstance(trigger, str) else trigger
                )

    def words(self) -> set[str]:
        """Return all single-word triggers and phrase first words. Any match requires one."""
        return {
            word
            for _, trigger in self.triggers()
            for word in ([trigger] if isinstance(trigger, str) else trigger.first_words)
        }


def _parse_literal(trigger: str) -> str | Phrase:
    text = trigger.lower()
    first_word = re.match(r"\w+", text)
    if first_word is None:
        raise ValueError(f"A trigger must begin with a letter or a digit: {trigger!r}")
    return text if first_word[0] == text else Phrase(re.escape(text), [first_word[0]])


def _filter_words(keywords: Collection[str]) -> Column:
    """Filter the text's words to `keywords`. Words contain no quotes, so they need no escaping."""
    if len(keywords) <= _MAX_UNHASHED_LIST_SIZE:
        keyword_array = collection_literal(sorted(keywords), "array<string>")
        return F.filter(_WORDS_COL, lambda word: F.array_contains(keyword_array, word))
    in_list_sql = ", ".join(f"'{word}'" for word in sorted(keywords))
    return F.expr(f"filter({_WORDS_COL}, _word -> _word IN ({in_list_sql}))")


def _match_labels(rule_set: RuleSet, text: Column) -> Column:
    labels_by_word: dict[str, list[str]] = {}
    phrase_labels = []
    for label, trigger in rule_set.triggers():
        if isinstance(trigger, str):
            labels_by_word.setdefault(trigger, []).append(label)
        else:
            first_word_checks = (
                F.array_contains(_WORDS_COL, word) for word in trigger.first_words
            )
            matches = reduce(operator.or_, first_word_checks) & text.rlike(
                trigger.bounded_pattern()
            )
            phrase_labels.append(F.when(matches, label))

    label_lookup = collection_literal(labels_by_word, "map<string,array<string>>")
    word_labels = F.flatten(
        F.transform(_filter_words(labels_by_word), lambda word: label_lookup[word])
    )
    ordered_labels = collection_literal(list(rule_set.rules), "array<string>")
    matched_labels = F.array_intersect(
        ordered_labels, F.concat(word_labels, F.array(*phrase_labels))
    )
    return (
        F.get(matched_labels, 0) if rule_set.first_only else join_tags(matched_labels)
    )


def tag_text(
    df: DataFrame, text_col: str, rule_sets: Mapping[str, RuleSet]
) -> DataFrame:
    """Add a tag column for each rule set. It is null if no rule matches or the text is null."""
    if not rule_sets:
        return df
    keywords = set().union(*(rule_set.words() for rule_set in rule_sets.values()))
    casefolded_df = df.withColumn("_folded", fold_case(F.col(text_col)))
    tokenized_df = casefolded_df.withColumn(_WORDS_COL, split_words(F.col("_folded")))
    keywords_df = with_columns_no_inline(
        tokenized_df, {_WORDS_COL: _filter_words(keywords)}
    )
    tag_cols = {
        name: _match_labels(rule_set, F.col("_folded"))
        for name, rule_set in rule_sets.items()
    }
    return keywords_df.withColumns(tag_cols).drop("_folded", _WORDS_COL)


def explode_tags(
    df: DataFrame, keys: Sequence[str], tag_cols: Sequence[str]
) -> DataFrame:
    """Return one row per tag with `keys`, `kind` (source column), `tag` and 1-based `position`."""
    unpivoted_df = df.unpivot(list(keys), list(tag_cols), "kind", "_tags")
    tags_df = unpivoted_df.select(
        *keys, "kind", F.posexplode(split_tags("_tags")).alias("_index", "tag")
    )
    return tags_df.select(*keys, "kind", "tag", (F.col("_index") + 1).alias("position"))
