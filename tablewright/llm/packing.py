"""Packing documents into training sequences of a fixed number of tokens.

The rule is that of Csirik et al., "On the sum-of-squares algorithm for bin packing" (JACM 2006):
with N(g) open sequences that have room for exactly g more tokens, a piece goes where the sum of
all N(g)^2 becomes smallest. That keeps gaps of many sizes in stock, so most get filled exactly.
"""

import zlib
from collections import defaultdict
from collections.abc import Callable
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import TextFunction, materialize_in_small_batches, text_udf
from tablewright.llm.token_ids import WordEncoder
from tablewright.operators.ranking import number_in_order
from tablewright.scratch import materialize

_PIECE = pa.struct(
    {
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
        "ids": pa.binary(),
    }
)
_PIECES = "array<struct<start: bigint, length: bigint, ids_crc32: bigint, ids: binary>>"


def sum_of_squares(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence, numbered from 0, in which each item is placed, taking them in order.

    Among equally good places the tightest wins, and a new sequence comes last.
    """
    open_by_gap = defaultdict(list)
    # What the sum gains if a gap of this size is added, and if one is taken away.
    adding = np.ones(capacity, np.int32)
    adding[0] = 0
    impossible = np.iinfo(np.int32).max // 2
    taking = np.full(capacity + 1, impossible, np.int32)
    taking[capacity] = 0

    def recount(gap: int) -> None:
        count = len(open_by_gap[gap])
        adding[gap], taking[gap] = 2 * count + 1, 1 - 2 * count if count else impossible

    placed, opened = [], 0
    for length in lengths.tolist():
        left = int((taking[length:] + adding[: capacity + 1 - length]).argmin())
        if left + length == capacity:
            sequence, opened = opened, opened + 1
        else:
            sequence = open_by_gap[left + length].pop()
            recount(left + length)
        if left:
            open_by_gap[left].append(sequence)
            recount(left)
        placed.append(sequence)
    return np.array(placed, np.int64)


def pack_lengths(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Number sequences from 0 and give each item one, placing the longest items first.

    The rule expects more items to come, and so ends with gaps in stock. The emptiest sequences
    are therefore packed again among themselves, ever fewer of them, wherever that costs none.
    """
    order = np.argsort(-lengths, kind="stable")
    lengths = lengths[order]
    placed = sum_of_squares(lengths, capacity)
    fewest = ceil(lengths.sum() / capacity)
    share = int(placed.max()) + 1
    while share > 1 and placed.max() >= fewest:
        filled = np.bincount(placed, lengths)
        share = min(share, int((filled < capacity).sum()))
        chosen = np.isin(placed, np.argsort(filled, kind="stable")[:share])
        again = sum_of_squares(lengths[chosen], capacity)
        if again.max() < share:
            placed[chosen] = len(filled) + again
            placed = np.unique(placed, return_inverse=True)[1]
        share = share * 3 // 4
    return placed[np.argsort(order)]


def token_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    with_ids: bool = True,
) -> DataFrame:
    """Encode each `text`, append `end_id`, and cut only what exceeds `capacity` tokens.

    Returns `doc_id`, `piece` (from 0), `start`, `length`, `ids` (little-endian 32-bit numbers;
    null unless `with_ids`) and their `ids_crc32`. All pieces of a document but the first are
    full. A null or empty text is `end_id` alone, and bytes that are not UTF-8 count as U+FFFD.
    Every row is encoded, whether its id is null or repeated.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    end = np.array([end_id], "<u4")

    def cut(ids: np.ndarray) -> list[tuple]:
        stops = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
        parts = ((start, ids[start:stop]) for start, stop in zip([0, *stops], stops))
        return [
            (start, len(part), zlib.crc32(part), part.tobytes() if with_ids else None)
            for start, part in parts
        ]

    def prepare() -> TextFunction:
        encode = WordEncoder(definition)
        return lambda texts: pa.array(
            [cut(np.concatenate([ids, end])) for ids in encode(texts)], pa.list_(_PIECE)
        )

    pieces = text_udf(prepare, _PIECES)(F.make_valid_utf8("text"))
    numbered = docs.select("doc_id", F.posexplode(pieces).alias("piece", "content"))
    return numbered.select("doc_id", "piece", "content.*")


def _pack_shards(
    dealt: DataFrame, capacity: int, name: Callable[[pa.Table, np.ndarray], np.ndarray]
) -> DataFrame:
    """Pack each `shard` on its own. `name` turns the sequences of its pieces into their ids."""

    def pack(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([(column, "ascending") for column in shard.column_names])
        lengths = shard["length"].to_numpy()
        placed = name(shard, pack_lengths(lengths, capacity))
        order = np.argsort(placed, kind="stable")
        placed = placed[order]
        before = np.cumsum(lengths[order]) - lengths[order]
        shard = shard.take(order).append_column("sequence_id", [placed])
        return shard.append_column(
            "offset", [before - before[np.searchsorted(placed, placed)]]
        )

    schema = f"{dealt.schema.toDDL()}, sequence_id bigint, offset bigint"
    return dealt.groupBy("shard").applyInArrow(pack, schema).drop("shard")


def place_pieces(
    pieces: DataFrame, capacity: int, shard_pieces: int = 50_000
) -> DataFrame:
    """Give the stored `token_pieces` a `sequence_id` and their `offset` there, in place of `ids`.

    Only lengths are shuffled. They are dealt by hash into shards of about `shard_pieces`, each a
    fair sample of all lengths, and every shard is packed on its own. Pieces of equal length are
    placed in the order of their ids, so the result does not depend on the partitioning.
    """
    shards = max(ceil(pieces.count() / shard_pieces), 1)
    lengths = pieces.drop("ids")
    dealt = lengths.withColumn(
        "shard", F.pmod(F.xxhash64(*lengths.columns), F.lit(shards))
    )
    return _pack_shards(
        dealt, capacity, lambda own, ids: ids * shards + own["shard"].to_numpy()
    )


def _number_of_longest_piece(window: pa.Table, placed: np.ndarray) -> np.ndarray:
    # The first piece would not do: of many short pieces, one nearly always comes early.
    longest_first = np.argsort(-window["length"].to_numpy(), kind="stable")
    leaders = longest_first[np.unique(placed[longest_first], return_index=True)[1]]
    return window["number"].to_numpy()[leaders][placed]


def place_in_order(
    pieces: DataFrame, order: DataFrame, capacity: int, window_pieces: int = 2048
) -> DataFrame:
    """As `place_pieces`, but rising `sequence_id`s follow the `position` of each id in `order`.

    Each run of `window_pieces` pieces is packed on its own, so no piece moves further than that. A
    repeated id takes its first position. Pieces without an id or a position are spread by a hash.
    """
    firsts = materialize(
        order.groupBy("doc_id").agg(F.min("position").alias("position"))
    )
    last = firsts.select(F.max("position")).first()[0] or 0
    lengths = pieces.drop("ids")
    anywhere = F.pmod(F.xxhash64(*lengths.columns), F.lit(last + 1))
    placed = lengths.join(firsts, "doc_id", "left")
    placed = materialize(
        placed.withColumn("position", F.coalesce("position", anywhere))
    )
    numbered = number_in_order(placed, "number", "position", *lengths.columns).drop(
        "position"
    )
    dealt = numbered.withColumn("shard", F.expr(f"(number - 1) div {window_pieces}"))
    return _pack_shards(dealt, capacity, _number_of_longest_piece).drop("number")


def _placed(pieces: DataFrame, order: DataFrame | None, capacity: int) -> DataFrame:
    if order is None:
        return place_pieces(pieces, capacity)
    return place_in_order(pieces, order, capacity)


def packing_plan(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    order: DataFrame | None = None,
) -> DataFrame:
    """Where every piece of every document goes; see `token_pieces` and `place_pieces`.

    With an `order`, such as the schedule of a mixture, see `place_in_order`.
    """
    pieces = token_pieces(docs, tokenizer_path, capacity, end_id, with_ids=False)
    return _placed(materialize_in_small_batches(pieces), order, capacity)


def packed_sequences(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    order: DataFrame | None = None,
) -> DataFrame:
    """The sequences of `packing_plan` themselves, without padding.

    Returns `sequence_id`, its `ids`, and the `doc_ids` and `offsets` of its pieces, from which a
    trainer builds the attention mask.
    """
    pieces = materialize_in_small_batches(
        token_pieces(docs, tokenizer_path, capacity, end_id)
    )
    key = F.struct("doc_id", "piece", "ids_crc32").alias("key")
    ids = pieces.select(key, "ids").dropDuplicates(["key"])
    filled = _placed(pieces, order, capacity).select("*", key).join(ids, "key")
    parts = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return filled.groupBy("sequence_id").agg(
        F.aggregate(
            parts["ids"], F.lit(b""), lambda head, tail: F.concat(head, tail)
        ).alias("ids"),
        parts["doc_id"].alias("doc_ids"),
        parts["offset"].alias("offsets"),
    )
