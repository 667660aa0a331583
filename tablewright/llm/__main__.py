"""The command line of the corpus queries: `python -m tablewright.llm --help`."""

import argparse
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tablewright.llm import queries
from tablewright.llm.merkle import audit_dataset, is_manifest_complete
from tablewright.llm.selection import broadcast_if_small
from tablewright.llm.toxicity import (
    ToxicityModel,
    threshold_report,
    toxicity_reasons,
    toxicity_scores,
    train_toxicity_model,
)
from tablewright.scratch import materialize
from tablewright.session import build_session
from tablewright.sources.sinks import Output
from tablewright.sources.tables import read_table

_QUERIES = (
    queries.language_id,
    queries.pii_surrogates,
    queries.exact_dedup,
    queries.jaccard_join,
    queries.substring_dedup,
    queries.embedding_dedup,
    queries.token_counts,
    queries.source_mixing,
    queries.sequence_packing,
    queries.warc_round_trip,
    queries.toxicity,
    queries.dataset_manifest,
    queries.repaired_conversations,
)


def _query(spark: SparkSession, options: argparse.Namespace) -> int:
    output = Output(options.output)
    kept = (
        [output.folder("archive").path]
        if options.query is queries.warc_round_trip
        else []
    )
    output.write(options.query(spark, options.tables, *kept), options.name)
    return 0


def _train_toxicity(spark: SparkSession, options: argparse.Namespace) -> int:
    docs, labels = (
        read_table(spark, options.tables, name) for name in ("documents", "labels")
    )
    train_toxicity_model(docs, labels).save(options.output)
    return 0


def _score_toxicity(spark: SparkSession, options: argparse.Namespace) -> int:
    docs = read_table(spark, options.tables, "documents")
    output = Output(options.output)
    model = ToxicityModel.load(spark, options.model)
    scores = output.write(toxicity_scores(docs, model), "toxicity_scores")
    flagged = materialize(
        scores.filter(scores.score >= options.explain_from).select("doc_id")
    )
    explained = docs.join(broadcast_if_small(flagged), "doc_id", "left_semi")
    output.write(toxicity_reasons(explained, model), "toxicity_reasons")
    if options.labels:
        labels = spark.read.parquet(options.labels)
        output.write(threshold_report(scores, labels), "toxicity_thresholds")
    return 0


def _audit(spark: SparkSession, options: argparse.Namespace) -> int:
    manifest = spark.read.parquet(options.manifest)
    statuses = audit_dataset(
        read_table(spark, options.tables, "documents"), manifest, options.root
    )
    written = Output(options.output).write(statuses, "audit")
    counts = dict(written.groupBy("status").count().collect())
    complete = is_manifest_complete(manifest, options.root)
    print(json.dumps({**counts, "manifest_complete": complete}, sort_keys=True))
    return 0 if complete and counts.keys() == {"intact"} else 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tablewright.llm", description="Prepare a text corpus."
    )
    commands = parser.add_subparsers(dest="name", metavar="command", required=True)

    def add(name: str, summary: str, **defaults: Callable) -> argparse.ArgumentParser:
        command = commands.add_parser(name, help=summary)
        command.add_argument("tables", help="the folder that holds the input tables")
        command.add_argument(
            "output", help="the folder in which the result is written or replaced"
        )
        command.set_defaults(**defaults)
        return command

    for query in _QUERIES:
        add(query.__name__, query.__doc__, action=_query, query=query)
    add(
        "train_toxicity",
        "Learn from all labels and store the model.",
        action=_train_toxicity,
    )
    score = add(
        "score_toxicity",
        "Score by a stored model, with reasons.",
        action=_score_toxicity,
    )
    score.add_argument(
        "--model", required=True, help="the output folder of train_toxicity"
    )
    score.add_argument(
        "--explain-from",
        type=float,
        default=queries.TOXICITY_THRESHOLD,
        metavar="SCORE",
    )
    score.add_argument(
        "--labels", help="a table of unseen labels, by which to judge thresholds"
    )
    audit = add(
        "audit", "Check against a manifest; exits with 1 on any change.", action=_audit
    )
    audit.add_argument(
        "--manifest", required=True, help="the table that dataset_manifest wrote"
    )
    audit.add_argument(
        "--root", required=True, help="its root, from a place that you trust"
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status. A query's result is written under its name."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    spark = SparkSession.getActiveSession() or build_session(
        f"tablewright {options.name}"
    )
    needs_key = options.name == queries.pii_surrogates.__name__
    if needs_key and not spark.conf.get(queries.PII_SECRET_CONF_KEY, None):
        parser.error(
            f"set {queries.PII_SECRET_CONF_KEY} to a secret before surrogates are written"
        )
    return options.action(spark, options)


if __name__ == "__main__":
    sys.exit(main())
