"""Test the pipeline stage by stage on a corpus with rows for each filtering stage to remove."""

import random
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from tablewright.llm.mixing import Mixture, proportional_weights
from tablewright.llm.packing import pack_lengths
from tablewright.scratch import materialize
from tests.frames import frame
from tests.llm.corpus import random_text, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, lang string, source string"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(15)
    sources = ["hot"] * 80 + ["a", "b", "c", None] * 5
    clean_rows = [
        (n, random_text(rng, 80), "en", source) for n, source in enumerate(sources)
    ]
    first_text = clean_rows[0][1]
    rows = [
        *clean_rows[:-2],
        *(
            (98, random_text(rng, 20_000), None, "c"),
            (None, random_text(rng, 80), "en", None),
        ),
        *((100, None, "en", "a"), (101, "", None, None), (102, "12 34", "en", "a")),
        *((103, first_text.replace(" ", "", 1), "en", "a"), clean_rows[1]),
        (104, f"{first_text} and more", "en", "a"),
    ]
    docs = with_conflicting_columns(
        frame(spark, SCHEMA, rows), "score kept position id"
    )
    columns, id_counts_by_stage = docs.columns, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = materialize(stage(spark, docs, str(tmp_path)))
        id_counts_by_stage.append(Counter(row.doc_id for row in docs.collect()))

    language_filtered, exact_deduped, near_deduped, mixed, packed = id_counts_by_stage
    assert language_filtered == Counter([*range(99), None, 103, 1, 104])
    assert exact_deduped == Counter([*range(99), None, 104])
    assert near_deduped == Counter([*range(99), None])
    assert (near_deduped - mixed).keys() <= set(range(80))
    assert sum(mixed[doc_id] for doc_id in range(80)) == 40
    assert (packed.keys(), packed[98] > 1) == (mixed.keys(), True)


def test_every_prefix_of_packed_output_follows_source_weights(spark):
    rng = random.Random(16)
    # Document lengths differ so much by source that packing alone would order the output by source.
    specs = {
        "long": (4000, 900, 1500),
        "middle": (3000, 200, 500),
        "short": (9000, 5, 60),
    }
    doc_specs = [
        (name, rng.randint(*bounds))
        for name, (n, *bounds) in specs.items()
        for _ in range(n)
    ]
    rows = [
        (n, " a" * num_words, "en", name)
        for n, (name, num_words) in enumerate(doc_specs)
    ]
    mixed = materialize(
        corpus_pipeline.mix_sources(spark, frame(spark, SCHEMA, rows), "")
    )
    plan = (
        corpus_pipeline.pack_sequences(spark, mixed, "")
        .orderBy("sequence_id")
        .collect()
    )

    positions = dict(
        Mixture(mixed, proportional_weights(mixed))
        .schedule()["doc_id", "position"]
        .collect()
    )
    windows = [positions[row.doc_id] // 2048 for row in plan]
    assert windows == sorted(windows)
    targets = Counter(doc_specs[doc_id][0] for doc_id in positions)
    counts = Counter()
    for length, row in enumerate(plan, 1):
        counts[doc_specs[row.doc_id][0]] += 1
        deviation = max(
            abs(counts[name] - targets[name] * length / len(plan)) for name in targets
        )
        assert deviation < (1 if length % 2048 == 0 else 200)
    unwindowed_count = (
        pack_lengths(np.array([row.length for row in plan]), 2048).max() + 1
    )
    assert len({row.sequence_id for row in plan}) < 1.02 * unwindowed_count


def test_failed_run_resumes_from_last_checkpoint(spark, tmp_path, monkeypatch):
    rows = [(1, "a b", "en", "x"), (2, "ab", "en", "x"), (3, "c", "en", "x")]
    frame(spark, SCHEMA, rows).write.parquet(str(tmp_path / "documents.parquet"))
    dedup = corpus_pipeline.drop_exact_copies
    packing = corpus_pipeline.pack_sequences

    def failing_stage(spark, docs, sf_dir):
        return docs.selectExpr("string(raise_error('stopped')) AS text")

    def run_stages(first, second, input_dir=str(tmp_path)):
        monkeypatch.setattr(
            corpus_pipeline, "STAGES", [("exact", first), ("packing", second)]
        )
        return corpus_pipeline.run_with_checkpoints(
            spark, input_dir, str(tmp_path / "out")
        )

    with pytest.raises(Exception, match="stopped"):
        run_stages(dedup, failing_stage)
    assert sorted(
        row.doc_id for row in run_stages(failing_stage, packing).collect()
    ) == [1, 3]

    frame(spark, SCHEMA, []).write.parquet(
        str(tmp_path / "other" / "documents.parquet")
    )
    with pytest.raises(ValueError, match="another folder"):
        run_stages(dedup, packing, str(tmp_path / "other"))


def test_empty_input(spark, tmp_path):
    frame(spark, SCHEMA, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
