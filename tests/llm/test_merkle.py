"""Tests for Merkle manifests against a pure-Python reference implementation on synthetic rows."""

import hashlib
import json
import random
from itertools import batched, groupby

import pytest
from pyspark.sql import functions as F

from tablewright.llm import queries
from tablewright.llm.__main__ import main
from tablewright.llm.merkle import (
    DOCUMENT_FIELDS,
    audit_dataset,
    compute_root_from_proof,
    is_manifest_complete,
    merkle_manifest,
)
from tablewright.scratch import materialize
from tablewright.sources.tables import read_table
from tests.frames import frame, collect_tuples
from tests.llm.corpus import make_edge_case_texts, with_conflicting_columns

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string"
MANIFEST_SCHEMA = """doc_id bigint, position bigint, leaf string, subroot string, root string,
    proof array<struct<before: string, after: string>>"""


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def build_merkle_tree(leaves, fanout):
    """Return the root hash and each leaf's proof: its left and right siblings at every level."""
    proofs = [[] for _ in leaves]
    nodes = leaves
    leaves_per_node = 1
    while len(nodes) > 1:
        sibling_groups = list(batched(nodes, fanout))
        for leaf_index, proof in enumerate(proofs):
            group_index, offset = divmod(leaf_index // leaves_per_node, fanout)
            proof.append(
                (
                    "".join(sibling_groups[group_index][:offset]),
                    "".join(sibling_groups[group_index][offset + 1 :]),
                )
            )
        nodes = [digest(*siblings) for siblings in sibling_groups]
        leaves_per_node = leaves_per_node * fanout
    return nodes[0], proofs


def expected_manifest(rows, fanout=2):
    def sort_key(row):
        return (
            row[2] is not None,
            (row[2] or "").encode(),
            row[0] is not None,
            row[0],
            leaf_of(row),
        )

    groups = [
        list(group)
        for _, group in groupby(sorted(rows, key=sort_key), lambda row: row[2])
    ]
    subtrees = [build_merkle_tree([*map(leaf_of, group)], fanout) for group in groups]
    root, subroot_proofs = build_merkle_tree(
        [subroot for subroot, _ in subtrees], fanout
    )
    entries = (
        (row[0], leaf_of(row), subroot, root, proof + subroot_proof)
        for group, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for row, proof in zip(group, proofs)
    )
    return [
        (doc_id, position, *rest) for position, (doc_id, *rest) in enumerate(entries, 1)
    ]


def make_edge_case_rows():
    rng = random.Random(12)
    langs = [*["en"] * 12, None, "", "Z", "é", "～", "🚀"]
    rows = [
        (
            n - 9,
            rng.choice([None, "", "-", "1:a"]),
            rng.choice(langs),
            rng.choice([None, -n]),
            text,
        )
        for n, text in enumerate(make_edge_case_texts(90))
    ]
    return [
        *rows,
        rows[9],
        rows[9],
        (*rows[8][:4], "other"),
        (None,) * 5,
        (7, "a", "solo", 1, "x"),
    ]


@pytest.mark.parametrize(("fanout", "tile_nodes"), [(2, 1024), (2, 4), (3, 5), (16, 2)])
def test_manifest_matches_reference(spark, divided, fanout, tile_nodes):
    docs = with_conflicting_columns(
        frame(spark, SCHEMA, make_edge_case_rows()), "leaf node size tree own position"
    )
    actual = merkle_manifest(docs.repartition(3), fanout=fanout, tile_nodes=tile_nodes)
    assert collect_tuples(actual.orderBy("position")) == expected_manifest(
        make_edge_case_rows(), fanout
    )


def test_single_leaf_is_root_and_empty_input_yields_empty_manifest(spark):
    row = (1, "web", "en", 2, "hi")
    docs = with_conflicting_columns(frame(spark, SCHEMA, [row]), "size root")
    actual = merkle_manifest(docs, keep=["size", "root", "dotted.name"])
    assert collect_tuples(actual) == [(1, 1, *[leaf_of(row)] * 3, [], "mine", "mine")]
    assert merkle_manifest(frame(spark, SCHEMA, [])).collect() == []


def test_audit_reports_changes_since_manifest(spark):
    rows = [(n, "web", "ab"[n in (1, 3)], n, f"text {n}") for n in [*range(6), None]]
    manifest = materialize(merkle_manifest(frame(spark, SCHEMA, rows)))
    root = manifest.first().root
    assert manifest.filter(compute_root_from_proof("leaf", "proof") != root).isEmpty()

    forged_row = (4, "web", "a", 4, "forged")
    forged_leaf = F.when(F.col("doc_id") == 4, leaf_of(forged_row)).otherwise(
        F.col("leaf")
    )
    modified_docs = [
        rows[0],
        (*rows[1][:4], "edited"),
        rows[3],
        rows[3],
        forged_row,
        *rows[5:],
    ]
    modified_docs = frame(spark, SCHEMA, [*modified_docs, (9, None, None, None, None)])
    statuses = audit_dataset(
        modified_docs, manifest.withColumn("leaf", forged_leaf), root
    )
    assert dict(statuses.collect()) == {
        **dict.fromkeys([0, 5, None], "intact"),
        **{1: "altered", 2: "missing", 3: "altered", 4: "unproven", 9: "added"},
    }


@pytest.mark.parametrize("fanout", [2, 5])
def test_complete_manifest_requires_each_leaf_exactly_once(spark, fanout):
    entries = expected_manifest(make_edge_case_rows(), fanout)
    root = entries[0][4]
    forged_entry = (*entries[40][:2], digest("forged"), *entries[40][3:])
    invalid_manifests = [
        entries[:-1],
        [*entries, entries[3]],
        [*entries[:40], entries[41], *entries[41:]],
        [*entries[:40], forged_entry, *entries[41:]],
        [],
    ]
    assert is_manifest_complete(frame(spark, MANIFEST_SCHEMA, entries), root)
    assert not is_manifest_complete(
        frame(spark, MANIFEST_SCHEMA, entries), digest("another root")
    )
    assert not any(
        is_manifest_complete(frame(spark, MANIFEST_SCHEMA, rows), root)
        for rows in invalid_manifests
    )


def test_audit_fails_when_row_and_manifest_entry_are_both_missing(
    spark, tmp_path, capsys
):
    rows = [(n, "web", "en", n, f"text {n}") for n in range(5)]
    entries = expected_manifest(rows)
    for num_rows, exit_code in ((5, 0), (4, 1)):
        folder = f"{tmp_path}/{num_rows}"
        frame(spark, SCHEMA, rows[:num_rows]).write.parquet(
            f"{folder}/documents.parquet"
        )
        frame(spark, MANIFEST_SCHEMA, entries[:num_rows]).write.parquet(
            f"{folder}/manifest"
        )
        manifest_args = ["--manifest", f"{folder}/manifest", "--root", entries[0][4]]
        assert main(["audit", folder, folder, *manifest_args]) == exit_code
        summary = json.loads(capsys.readouterr().out)
        assert summary == {"intact": num_rows, "manifest_complete": exit_code == 0}


def test_sample_documents_manifest_matches_reference(spark, sample_root):
    folder = str(sample_root / "sf0.001")
    rows = collect_tuples(
        read_table(spark, folder, "documents").select(*DOCUMENT_FIELDS)
    )
    actual = queries.dataset_manifest(spark, folder).orderBy("position")
    assert collect_tuples(actual) == expected_manifest(rows)
