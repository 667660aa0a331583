"""Small synthetic corpora and brute-force reference implementations."""

import random
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.frames import frame

_FRAGMENTS = [
    *(
        "the",
        "The",
        " of",
        "tion",
        "ing",
        "it's",
        "'ll",
        "12",
        "3.5",
        "é",
        "ß",
        "e\u0301",
    ),
    *(
        " ",
        " ",
        " ",
        "  ",
        " " * 19,
        "\n",
        "\r\n",
        "\t",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x85",
        "▁",
    ),
    *(
        "中文",
        "𠮷",
        "🚀",
        "\U000e0041",
        "\x00",
        "\ufffd",
        ".",
        ");\r",
        "<s>",
        "</s>",
        "<unk>",
    ),
    *("<0x41>", "<|endoftext|>", "<", "aaaa", "----", "Привет"),
]


def make_edge_case_texts(count: int = 300) -> list[str | None]:
    """Return null, empty, blank and very long texts, plus random mixes of edge-case fragments."""
    rng = random.Random(1)
    mixed_texts = (
        "".join(rng.choices(_FRAGMENTS, k=rng.randrange(30))) for _ in range(count)
    )
    return [None, "", " ", "\n", "ab" * 20_000, "long text, " * 30_000, *mixed_texts]


def random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate a text of random words, so that any two texts have negligible overlap."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add space-separated `column_names` that collide with an operator's internal columns."""
    return df.withColumns(
        {name: F.lit("mine") for name in [*column_names.split(), "dotted.name"]}
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], conflicting_columns: str = ""
) -> DataFrame:
    """Create a multi-partition DataFrame of (doc_id, text) rows plus `conflicting_columns`."""
    return with_conflicting_columns(
        frame(spark, "doc_id bigint, text string", rows), conflicting_columns
    ).repartition(3)


def brute_force_components[T](
    items: Mapping[int, T], is_linked: Callable[[T, T], bool]
) -> list[tuple]:
    """Return (id, link count, root, is root) per item; a component's root is its smallest ID."""
    link_counts, components = dict.fromkeys(items, 0), {key: {key} for key in items}
    for left, right in combinations(items, 2):
        if is_linked(items[left], items[right]):
            link_counts[left] += 1
            link_counts[right] += 1
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                components |= dict.fromkeys(merged, merged)
    return [
        (key, link_counts[key], min(components[key]), key == min(components[key]))
        for key in items
    ]
