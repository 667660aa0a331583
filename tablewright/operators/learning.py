"""MLlib models trained on bag-of-words features, with a holdout set for evaluation.

The prediction operators take a DataFrame with a `label`, a `split` from `with_train_test_split`
and a string array of `tokens`, and replace `tokens` with a `prediction`. Training uses only the
labels in the `train` split. Feature hashing bounds the model size without dropping any tokens.
"""

from collections.abc import Sequence

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import (
    CountVectorizer,
    CountVectorizerModel,
    IndexToString,
    StringIndexerModel,
)
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.literals import collection_literal
from tablewright.functions.text import split_tags
from tablewright.scratch import checkpoint

TRAIN = "train"
TEST = "test"
UNLABELLED = "unlabelled"

_HOLDOUT_INTERVAL = 5
_MAX_FEATURES = 1 << 18
_MAX_WEIGHTS = 1 << 22
_MAX_CLASSES = 1 << 15
_UNLIMITED_ITERATIONS = 2**31 - 1


def with_train_test_split(df: DataFrame, row_number_col: str) -> DataFrame:
    """Add `split`: `unlabelled` for null labels, `test` for every fifth row, otherwise `train`."""
    is_holdout = F.col(row_number_col) % _HOLDOUT_INTERVAL == 0
    split = (
        F.when(F.isnull("label"), UNLABELLED).when(is_holdout, TEST).otherwise(TRAIN)
    )
    return df.withColumn("split", split)


def build_tokens(*word_arrays: Column, **values: Column | str) -> Column:
    """Combine word arrays and scalar values, encoded as `name=value`, into one `tokens` array.

    Every row also gets a constant token so that the feature set is never empty.
    """
    pairs = (
        F.concat_ws("=", F.lit(f":{name}"), value) for name, value in values.items()
    )
    scalar_tokens = F.array(F.lit(":"), *pairs)
    return F.concat(
        scalar_tokens, *(F.coalesce(words, F.array()) for words in word_arrays)
    ).alias("tokens")


def _with_hashed_features(
    examples: DataFrame, num_buckets: int = _MAX_FEATURES
) -> DataFrame:
    """Hash each row's tokens into `num_buckets` buckets and encode them as binary `features`.

    Buckets unseen in training are excluded, since smoothing them would overwhelm the others.
    """
    buckets = F.transform(
        "tokens", lambda token: F.pmod(F.hash(token), num_buckets).cast("string")
    )
    hashed_df = examples.withColumn("tokens", buckets)
    vectorizer = CountVectorizer(
        inputCol="tokens", outputCol="features", vocabSize=num_buckets, binary=True
    )
    return vectorizer.fit(_filter_training_rows(hashed_df)).transform(hashed_df)


def _filter_training_rows(examples: DataFrame) -> DataFrame:
    return examples.filter(F.col("split") == TRAIN)


def _select_predictions(
    scored_df: DataFrame, examples: DataFrame, prediction: Column
) -> DataFrame:
    return scored_df.select(
        *examples.drop("tokens").columns, prediction.alias("prediction")
    )


def predict_class(examples: DataFrame) -> DataFrame:
    """Predict a string label using complement naive Bayes, which handles class imbalance."""
    examples = checkpoint(examples)
    class_counts = dict(
        _filter_training_rows(examples).groupBy("label").count().take(_MAX_CLASSES + 1)
    )
    if len(class_counts) > _MAX_CLASSES:
        raise ValueError(f"A label with over {_MAX_CLASSES} values is not a category")
    labels = sorted(class_counts)
    if len(labels) < 2:
        return _select_predictions(
            examples, examples, F.lit(labels[0] if labels else None).cast("string")
        )

    num_features = min(_MAX_WEIGHTS // len(labels), _MAX_FEATURES)
    features_df = _with_hashed_features(examples, num_features)
    label_indexer = StringIndexerModel.from_labels(
        labels, inputCol="label", outputCol="_class"
    )
    estimator = NaiveBayes(
        labelCol="_class",
        predictionCol="_predicted",
        probabilityCol="",
        rawPredictionCol="",
        modelType="complement",
    )
    model = estimator.fit(label_indexer.transform(_filter_training_rows(features_df)))
    label_decoder = IndexToString(
        inputCol="_predicted", outputCol="_name", labels=labels
    )
    return _select_predictions(
        label_decoder.transform(model.transform(features_df)), examples, F.col("_name")
    )


def predict_amount(
    examples: DataFrame, penalty: float = 2.0, tolerance: float = 1e-4
) -> DataFrame:
    """Predict a positive label using ridge regression on its logarithm.

    Training stops when the relative improvement in loss falls below `tolerance`.
    Predictions are clipped to the range of the training labels.
    """
    examples = checkpoint(examples)
    label_stats = F.count("*"), F.min("label"), F.max("label"), F.stddev(F.log("label"))
    row_count, min_label, max_label, log_stddev = (
        _filter_training_rows(examples).agg(*label_stats).first()
    )
    if min_label == max_label:
        return _select_predictions(examples, examples, F.lit(min_label).cast("double"))

    features_df = checkpoint(_with_hashed_features(examples).drop("tokens"))
    estimator = LinearRegression(
        labelCol="_log",
        predictionCol="_predicted",
        solver="l-bfgs",
        maxIter=_UNLIMITED_ITERATIONS,
        tol=tolerance,
        # Cancel MLlib's division by the standard deviation, which makes the penalty data-dependent.
        regParam=penalty * log_stddev / row_count,
        standardization=False,
    )
    model = estimator.fit(
        _filter_training_rows(features_df).select(
            "features", F.log("label").alias("_log")
        )
    )
    prediction = F.least(
        F.greatest(F.exp("_predicted"), F.lit(min_label)), F.lit(max_label)
    )
    return _select_predictions(model.transform(features_df), examples, prediction)


def cluster_tag_lists(
    df: DataFrame,
    tags_col: str,
    vocabulary: Sequence[str],
    num_clusters: int,
    seed: int = 1,
) -> DataFrame:
    """Assign a `cluster` to each row with a non-null tag list, using k-means on `vocabulary` tags.

    The model is trained on the distinct tag lists, weighted by frequency.
    """
    tagged_df = checkpoint(df).filter(F.isnotnull(tags_col))
    counts_df = checkpoint(
        tagged_df.groupBy(tags_col).count().sortWithinPartitions(tags_col)
    )
    collected_lists = sorted(row[tags_col] for row in counts_df.take(num_clusters + 1))
    if len(collected_lists) <= num_clusters:
        cluster_id = (
            F.array_position(
                collection_literal(collected_lists, "array<string>"), F.col(tags_col)
            )
            - 1
        )
        return tagged_df.withColumn("cluster", cluster_id.cast("int"))

    vectorizer = CountVectorizerModel.from_vocabulary(
        list(vocabulary), "_tags", "features"
    )

    def vectorize_tags(input_df: DataFrame) -> DataFrame:
        return vectorizer.transform(input_df.withColumn("_tags", split_tags(tags_col)))

    estimator = KMeans(
        k=num_clusters, seed=seed, weightCol="count", predictionCol="cluster"
    )
    return (
        estimator.fit(vectorize_tags(counts_df))
        .transform(vectorize_tags(tagged_df))
        .drop("_tags", "features")
    )
