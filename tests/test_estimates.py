"""Tests that compare sketches with exact counts and evaluate models on held-out rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.operators import learning
from tablewright.operators.sketches import find_heavy_hitters, sketch_profile
from tablewright.plans.audit import queries as audit
from tablewright.plans.postings import monthly
from tablewright.plans.postings import queries as postings
from tablewright.plans.postings.discovery import discover_terms
from tablewright.plans.products import queries as products
from tablewright.sources.tables import read_table
from tests.frames import frame, collect_tuples


@pytest.fixture
def sample_dir(sample_root):
    return str(sample_root / "sf0.01")


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def test_distinct_estimates_beyond_the_exact_range_of_the_sketch(spark):
    columns = ("string(id) AS many", "'' AS blank", "string(NULL) AS no")
    df = spark.range(200_000).selectExpr(*columns)
    unique, blank, all_null = sketch_profile(df, df.columns).collect()
    assert is_close(unique.distinct_estimate, 200_000)
    assert (tuple(blank), tuple(all_null)) == (
        ("blank", 200_000, 0, 1),
        ("no", 0, 200_000, 0),
    )


def test_approx_profile_matches_pandas_for_both_tables(spark, mixed_dir):
    rows = audit.approx_profile(spark, mixed_dir).collect()
    names = ("product_listings", "job_postings")
    tables = {name: read_table(spark, mixed_dir, name).toPandas() for name in names}
    assert len(rows) == 22
    for row in rows:
        column = tables[row.table_name][row.column_name]
        assert (row.non_null, row.missing) == (column.count(), column.isna().sum())
        assert is_close(row.distinct_estimate, column.nunique())


def test_approx_product_quartiles_are_within_rank_error(spark, sample_dir):
    cleaned_pdf = products.clean_products(spark, sample_dir).toPandas()
    for row in products.approx_numeric_stats(spark, sample_dir).collect():
        values = cleaned_pdf[row.column_name].dropna()
        assert (row["count"], row["mean"]) == (
            len(values),
            pytest.approx(values.mean()),
        )
        for name, quantile in (("p25", 0.25), ("p50", 0.5), ("p75", 0.75)):
            assert (values < row[name]).sum() <= (quantile + 0.001) * len(values) + 1
            assert (values <= row[name]).sum() >= (quantile - 0.001) * len(values) - 1


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    expr = """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 600 IN (1, 2, 4) THEN 'just in'
              WHEN id % 600 IN (5, 7) THEN 'out' ELSE string(id) END AS name"""
    actual = find_heavy_hitters(
        spark.range(300_000).selectExpr(expr), "name", 0.005, 0.001
    ).collect()
    assert {row.name: row.estimate for row in actual} == pytest.approx(
        {"hot": 100_000, "just in": 1_500}, abs=150
    )
    assert {row.total for row in actual} == {300_000}


def test_approx_top_companies_are_within_error_bounds(spark, mixed_dir):
    counts = postings.clean_company(spark, mixed_dir).toPandas().company.value_counts()
    actual = dict(
        collect_tuples(
            postings.approx_top_companies(spark, mixed_dir).drop("total_postings")
        )
    )
    shares = counts / counts.sum()
    assert (
        set(shares.index[shares >= 0.005])
        <= set(actual)
        <= set(shares.index[shares >= 0.004])
    )
    assert actual == pytest.approx(dict(counts[list(actual)]), abs=0.001 * counts.sum())


def test_periods_are_rolled_up_from_monthly_summaries(spark):
    parsed_df = spark.range(120_000).selectExpr(
        "array('2023-12-31', '2024-01-01', '2024-03-05', NULL)[id % 4] AS dates",
        "string(id DIV 8) AS company",
        "if(id % 4 = 0, 'per hour', 'per year') AS salary_unit",
        "double(id) AS amount",
    )
    periods = monthly.market_by_period(monthly.build_monthly_summaries(parsed_df))
    by_period = {row.period: row for row in periods.collect()}
    assert set(by_period) == {
        "2023-12",
        "2023-Q4",
        "2023",
        "2024-01",
        "2024-03",
        "2024-Q1",
        "2024",
    }
    assert all(is_close(row.companies_estimate, 15_000) for row in by_period.values())
    assert (by_period["2023"].salaried, by_period["2023"].median_estimate) == (0, None)
    assert (by_period["2024-Q1"].postings, by_period["2024-Q1"].salaried) == (
        60_000,
        60_000,
    )
    assert by_period["2024-Q1"].median_estimate == pytest.approx(
        60_000, abs=0.02 * 120_000
    )


def held_out(predictions):
    pdf = predictions.toPandas()
    assert pdf.prediction.notna().all()
    return pdf[pdf.split == learning.TRAIN].label, pdf[pdf.split == learning.TEST]


@pytest.mark.parametrize(
    ("query", "gain"),
    [
        (postings.predict_experience_level, 0.15),
        (postings.predict_company_sector, 0.3),
        (products.predict_product_category, 0.4),
    ],
)
def test_classifiers_beat_majority_class_baseline(spark, sample_dir, query, gain):
    y_train, test = held_out(query(spark, sample_dir))
    assert (test.label == test.prediction).mean() >= (
        test.label == y_train.mode()[0]
    ).mean() + gain


@pytest.mark.parametrize(
    ("query", "scale", "ratio"),
    [
        (postings.predict_salary, np.positive, 0.7),
        (products.predict_list_price, np.log, 0.6),
    ],
)
def test_regressors_beat_median_baseline(spark, sample_dir, query, scale, ratio):
    y_train, test = held_out(query(spark, sample_dir))

    def mean_absolute_error(prediction):
        return abs(scale(test.label) - scale(prediction)).mean()

    assert mean_absolute_error(test.prediction) <= ratio * mean_absolute_error(
        y_train.median()
    )


def collect_predictions(spark, predict, label_type, labels):
    rows = [
        (i, label, None if i == 1 else [f"w{i % 3}"]) for i, label in enumerate(labels)
    ]
    df = frame(spark, f"id int, label {label_type}, words array<string>", rows)
    tokens = learning.build_tokens(F.col("words"))
    examples = learning.with_train_test_split(df, "id").select(
        "id", "split", "label", tokens
    )
    return [row.prediction for row in predict(examples).orderBy("id").collect()]


@pytest.mark.parametrize(
    ("predict", "label_type", "values"),
    [
        (learning.predict_class, "string", ["a", "", "c", "unseen"]),
        (learning.predict_amount, "double", [1.0, 20.0, 300.0, 1e200]),
    ],
)
def test_held_out_labels_do_not_leak_into_predictions(
    spark, predict, label_type, values
):
    labels = [values[i % 3] for i in range(30)]
    altered_labels = [
        values[3] if i % 5 == 0 else label for i, label in enumerate(labels)
    ]
    assert collect_predictions(
        spark, predict, label_type, altered_labels
    ) == pytest.approx(collect_predictions(spark, predict, label_type, labels))
    assert collect_predictions(spark, predict, label_type, [values[0], None]) == [
        None,
        None,
    ]
    assert (
        collect_predictions(spark, predict, label_type, values[:2]) == [values[1]] * 2
    )


def test_posting_clusters_explain_skill_variance(spark, sample_dir):
    pdf = postings.cluster_postings(spark, sample_dir).toPandas()
    vectors = pdf.skills.str.get_dummies(", ")
    inertia = (
        ((vectors - vectors.groupby(pdf.cluster).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )
    assert inertia <= 0.85 * ((vectors - vectors.mean()) ** 2).to_numpy().sum()
    assert pdf.groupby("skills").cluster.nunique().max() == 1
    assert set(pdf.cluster) <= set(range(8))


def test_each_distinct_tag_list_gets_own_cluster_when_k_is_large_enough(spark):
    df = frame(spark, "tags string", [("a",), ("a, b",), ("a",), (None,)])
    clustered_df = learning.cluster_tag_lists(df, "tags", ["a", "b"], 2)
    assert sorted(collect_tuples(clustered_df)) == [("a", 0), ("a", 0), ("a, b", 1)]


def test_discover_terms_finds_unknown_tools_and_ignores_common_words(spark):
    # Zorvex, Quill Studio and Tramlake are fictional tool names.
    tools = ["Python", "SQL", "Tramlake", "Zorvex", "Quill Studio"]
    lines = [
        "We use {} daily.",
        "You know {} well.",
        "Tools: Git, {}.",
        "Learn {} here.",
    ]
    texts = [
        f"{line.format(tool)}\nWe offer tea, cake." for tool in tools for line in lines
    ]
    descriptions = frame(spark, "job_description string", zip([*texts, None, ""]))
    vocabulary = frame(spark, "term string", [(" TRAMLAKE ",), (None,)])
    candidates = discover_terms(descriptions, vocabulary).collect()
    assert {(row.term, row.mentions) for row in candidates} == {
        ("Zorvex", 4),
        ("Quill Studio", 4),
    }


def test_discover_terms_extends_collocations_to_full_phrases(spark):
    # Both multi-word tool names are fictional.
    unknown_tools = ["Ravlom Studio Cloud", "Ondric Deep Data Lake Suite"]
    lines = ["We use {} daily.", "You know {} well.", "Learn {} here."]
    texts = [
        (line.format(tool),)
        for tool in ["Python", "SQL", *unknown_tools]
        for line in lines
    ]
    descriptions = frame(spark, "job_description string", texts)
    candidates = discover_terms(descriptions, frame(spark, "term string", []))
    assert {row.term for row in candidates.collect()} == set(unknown_tools)


def test_rare_token_affects_prediction_in_large_dataset(spark):
    df = spark.range(700_000).selectExpr(
        "id", "if(id < 2, 'rare', 'usual') AS employer"
    )
    labelled_df = df.withColumn(
        "label", F.when(F.col("id") < 2, 800.0).otherwise(100.0)
    )
    tokens = learning.build_tokens(employer="employer")
    examples = learning.with_train_test_split(labelled_df, "id").select(
        "id", "split", "label", tokens
    )
    predictions = learning.predict_amount(examples).where("id < 9")
    actual = dict(collect_tuples(predictions.select("id", "prediction")))
    assert (actual[0] > 150, actual[5]) == (True, pytest.approx(100, rel=0.01))
