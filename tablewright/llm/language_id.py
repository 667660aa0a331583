"""Document language identification using a supervised byte-level convolutional network."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import (
    from_byte_buffers,
    to_byte_buffers,
    concat_ranges,
    text_udf,
)
from tablewright.llm.byte_network import BATCH_SIZE, STRIDE, ByteNetwork, Windows
from tablewright.llm.selection import broadcast_if_small, unique_column_name
from tablewright.operators.ranking import top_k_per_group
from tablewright.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_LETTER = r"\p{L}"
# Training texts are shuffled as passages and collected to the driver one part at a time.
_PASSAGE_BYTES = 16 * STRIDE
_PART_BYTES = 8 << 20
_OVERSAMPLING = 2
_PREDICTION = "struct<lang_pred: string, score: double>"
# A letter's UTF-8 lead byte roughly identifies its script. ASCII letters count as a single script.
_ASCII_LETTERS = list(ascii_letters.encode())
_LETTER_LEADS = [*_ASCII_LETTERS, *range(0xC3, 0xE2), *range(0xE3, 0xEE)]
# Minimum fraction of a language's letters that a script needs to count as used by that language.
_SCRIPT_SHARE = 0.001


def _count_bytes(
    byte_values: Sequence[int], data: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Count the bytes in each text that match any of `byte_values`."""
    positions = np.flatnonzero(np.isin(np.arange(256), byte_values)[data])
    return np.diff(np.searchsorted(positions, offsets))


def _find_unknown_script_lead_bytes(counts: np.ndarray) -> tuple[int, ...]:
    """Return the `_LETTER_LEADS` of scripts that no language uses, given per-language byte `counts`."""
    letter_totals = counts[:, _LETTER_LEADS].sum(axis=1, keepdims=True)
    counts[:, _ASCII_LETTERS] = counts[:, _ASCII_LETTERS].sum(axis=1, keepdims=True)
    is_known = (counts > _SCRIPT_SHARE * letter_totals).any(axis=0)
    return tuple(lead_byte for lead_byte in _LETTER_LEADS if not is_known[lead_byte])


@dataclass(frozen=True)
class LanguageModel:
    """A trained language classifier. Has no languages or network if there was no labelled text."""

    languages: tuple[str, ...]
    network: ByteNetwork | None
    foreign_leads: tuple[int, ...] = ()

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely language and its probability, averaged over all bytes.

        Softmax is overconfident on scripts not seen in training, so the score is discounted by the
        fraction of letters in those scripts.
        """
        text_probs = np.zeros((len(texts), 1 + len(self.languages)))
        data, offsets = to_byte_buffers(texts)
        windows = Windows(data, offsets)
        if self.network and len(windows):
            batches = (
                windows[start : start + BATCH_SIZE]
                for start in range(0, len(windows), BATCH_SIZE)
            )
            window_probs = np.vstack(
                [self.network.probabilities(batch) for batch in batches]
            )
            weights = windows.weight / np.diff(offsets)[windows.text]
            np.add.at(text_probs[:, 1:], windows.text, window_probs * weights[:, None])
        text_probs[
            ~pc.match_substring_regex(texts, _LETTER).to_numpy(zero_copy_only=False)
        ] = 0
        predicted_langs = pa.array([UNDETERMINED, *self.languages]).take(
            text_probs.argmax(axis=1)
        )
        script_penalty = _count_bytes(self.foreign_leads, data, offsets)
        if script_penalty.any():
            script_penalty = script_penalty / np.maximum(
                _count_bytes(_LETTER_LEADS, data, offsets), 1
            )
        scores = pa.array(np.minimum(text_probs.max(axis=1), 1) * (1 - script_penalty))
        return pa.StructArray.from_arrays(
            [predicted_langs, scores], ["lang_pred", "score"]
        )


def _sample_training_texts(
    labelled: DataFrame, per_language: int, max_documents: int
) -> DataFrame:
    """Sample distinct texts by hash, returning `lang`, `draw` (the hash) and the full `text`.

    Each language is downsampled at scan time to twice the target size, regardless of its frequency.
    """
    labelled = labelled.select("text", "lang").filter(F.isnotnull("lang"))
    sample_rate = (_OVERSAMPLING * per_language / F.count("*")).alias("share")
    sample_rates = broadcast_if_small(
        materialize(labelled.groupBy("lang").agg(sample_rate))
    )

    text_hash = F.shiftrightunsigned(F.xxhash64("text"), 1)
    is_sampled = (text_hash < F.col("share") * 2.0**63) & F.col("text").rlike(_LETTER)
    sampled = labelled.join(sample_rates, "lang").filter(is_sampled)
    sampled = sampled.select("lang", text_hash.alias("draw"), "text").distinct()
    ranked = materialize(
        top_k_per_group(sampled, ["lang"], ["draw"], per_language, "rank")
    )
    selected_keys = (
        ranked.select("rank", "lang").orderBy("rank", "lang").limit(max_documents)
    )
    return ranked.join(selected_keys, ["rank", "lang"], "left_semi").select(
        "lang", "draw", "text"
    )


def _split_passages(texts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each full text into consecutive passages, indexed by `number`."""
    for batch in texts:
        data, offsets = to_byte_buffers(batch["text"])
        counts = -(-np.diff(offsets) // _PASSAGE_BYTES)
        text_idx = np.repeat(np.arange(len(counts)), counts)
        passage_idx = concat_ranges(0, counts)
        passage_offsets = np.append(
            offsets[text_idx] + passage_idx * _PASSAGE_BYTES, offsets[-1]
        )
        numbered = (
            batch.select(["lang", "draw"])
            .take(text_idx)
            .append_column("number", passage_idx)
        )
        yield numbered.append_column(
            "passage", from_byte_buffers(data, passage_offsets).cast(pa.binary())
        )


@scratch_scope()
def train_language_model(
    labelled: DataFrame,
    per_language: int = 1000,
    max_documents: int = 50_000,
    filters: int = 16,
    steps_per_language: int = 150,
) -> LanguageModel:
    """Train a classifier on `text` and `lang`, skipping rows with no label or no letters.

    Samples up to `per_language` documents per language and at most `max_documents` in total.
    Training covers every window of the sampled texts, repeating them as needed to reach
    `steps_per_language`. `filters` is the number of filters per kernel width; increase it for more
    than a dozen languages. The model is deterministic and independent of input row order.
    """
    sample = _sample_training_texts(labelled, per_language, max_documents)
    bytes_by_lang = dict(
        sample.groupBy("lang").agg(F.sum(F.octet_length("text"))).collect()
    )
    if not bytes_by_lang:
        return LanguageModel((), None)
    languages = sorted(bytes_by_lang)
    num_parts = ceil(sum(bytes_by_lang.values()) / _PART_BYTES)
    passages = sample.mapInArrow(
        _split_passages, "lang string, draw long, number long, passage binary"
    )
    partition_key = F.pmod(F.xxhash64("draw", "number"), F.lit(num_parts))
    passages = materialize(
        passages.withColumn("part", partition_key).repartition("part")
    )
    rng = np.random.default_rng(0)
    byte_counts = np.zeros((len(languages), 256), np.int64)

    def generate_batches() -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
        for part_id in range(num_parts):
            table = passages.filter(F.col("part") == part_id).toArrow()
            table = table.sort_by(
                [(name, "ascending") for name in ("lang", "draw", "number")]
            )
            labels = pc.index_in(table["lang"], pa.array(languages)).to_numpy()
            data, offsets = to_byte_buffers(table["passage"].combine_chunks())
            for label, start, stop in zip(labels, offsets, offsets[1:]):
                byte_counts[label] += np.bincount(data[start:stop], minlength=256)
            windows = Windows(data, offsets)
            steps = ceil(
                max(
                    len(windows) / BATCH_SIZE,
                    steps_per_language * len(languages) / num_parts,
                )
            )
            batch_indices = np.resize(
                rng.permutation(len(windows)), (steps, BATCH_SIZE)
            )
            for step, indices in enumerate(batch_indices):
                yield windows[indices], labels[windows.text[indices]], (
                    part_id + step / steps
                ) / num_parts

    network = ByteNetwork(len(languages), filters, rng)
    network.fit(generate_batches())
    return LanguageModel(
        tuple(languages), network, _find_unknown_script_lead_bytes(byte_counts)
    )


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred` and its `score` in [0, 1], using the full `text` as the only input.

    Texts that are null or have no letters are `UNDETERMINED` with score 0, as are all texts if the
    model has no languages. Ties are broken alphabetically. Rows are scored independently without
    a shuffle, so ids may be null or duplicated.
    """
    prediction_col = unique_column_name(docs, "prediction")
    predict = text_udf(lambda: model.predict, _PREDICTION)
    fields = {name: F.col(prediction_col)[name] for name in ("lang_pred", "score")}
    return (
        docs.withColumn(prediction_col, predict("text"))
        .withColumns(fields)
        .drop(prediction_col)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Keep rows that score at least `min_score` for one of the model's languages.

    The default threshold keeps texts split evenly between two languages and drops texts mostly in
    an unknown script. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(_LETTER))
    prediction = text_udf(lambda: model.predict, _PREDICTION)("text")
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )
