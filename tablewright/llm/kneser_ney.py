"""Per-class interpolated Kneser-Ney bigram models, stored as DataFrames.

See Chen and Goodman, "An empirical study of smoothing techniques for language modeling" (1999).
Each class's discounted bigram counts are interpolated with its continuation counts, which are in
turn interpolated with the continuation counts shared by all classes. A bigram that is rare or
unseen in one class therefore backs off to the shared distribution.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.operators.joins import null_safe_join
from tablewright.scratch import materialize


def _interpolated_probability(
    count: Column, total: Column, num_types: Column, backoff: Column, discount: float
) -> Column:
    """Subtract `discount` from each of `num_types` counts and redistribute the mass by `backoff`."""
    discounted = F.greatest(count - discount, F.lit(0.0))
    return F.coalesce(
        F.try_divide(discounted + discount * num_types * backoff, total), backoff
    )


def _aggregate_counts(counts: str) -> Column:
    return F.struct(
        F.sum(counts).alias("total"), F.count_if(F.col(counts) > 0).alias("kinds")
    )


@dataclass(frozen=True)
class BigramModels:
    """Materialized tables for one bigram model per class. They grow with the training corpus."""

    classes: tuple[str, ...]
    discount: float
    pairs: DataFrame
    contexts: DataFrame
    backoffs: DataFrame

    @classmethod
    def fit(
        cls,
        pairs: DataFrame,
        vocabulary: DataFrame,
        classes: Sequence[str],
        discount: float = 0.75,
    ) -> "BigramModels":
        """Fit on materialized `pairs` with `previous`, `symbol` and a count named after each class.

        `vocabulary` lists every possible `symbol`, including those unseen in training.
        """
        contexts = pairs.groupBy("previous").agg(
            F.struct(*(_aggregate_counts(name).alias(name) for name in classes)).alias(
                "context"
            )
        )
        continuations = pairs.groupBy("symbol").agg(
            F.count("*").alias("shared"),
            *(F.count_if(F.col(c) > 0).alias(c) for c in classes)
        )
        continuations = vocabulary.join(continuations, "symbol", "left").fillna(
            0, ["shared", *classes]
        )
        # Add-one smoothing gives a non-zero probability to symbols that no class has seen.
        continuations = materialize(
            continuations.withColumn("shared", F.col("shared") + 1)
        )
        shared_total, *class_stats = continuations.select(
            F.sum("shared"), *map(_aggregate_counts, classes)
        ).first()
        class_probs = (
            _interpolated_probability(
                F.col(name),
                *map(F.lit, stats),
                F.col("shared") / shared_total,
                discount
            )
            for name, stats in zip(classes, class_stats)
        )
        backoff = F.struct(
            *(prob.alias(name) for prob, name in zip(class_probs, classes))
        ).alias("backoff")
        return cls(
            tuple(classes),
            discount,
            pairs.select("previous", "symbol", F.struct(*classes).alias("pair")),
            materialize(contexts),
            continuations.select("symbol", backoff),
        )

    def with_log_probabilities(self, df: DataFrame) -> DataFrame:
        """Add a column named after each class with its log-probability of `symbol` given `previous`."""
        df = null_safe_join(df, self.pairs, ["previous", "symbol"])
        df = null_safe_join(
            null_safe_join(df, self.contexts, ["previous"]), self.backoffs, ["symbol"]
        )

        def compute_probability(class_name: str) -> Column:
            count, context, backoff = (
                F.col(col_name)[class_name]
                for col_name in ("pair", "context", "backoff")
            )
            return _interpolated_probability(
                count, context["total"], context["kinds"], backoff, self.discount
            )

        log_probs = {name: F.log(compute_probability(name)) for name in self.classes}
        return df.withColumns(log_probs).drop("pair", "context", "backoff")
