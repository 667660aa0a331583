"""Predict missing listing attributes, holding out 20% of the labelled rows as a test set."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.money import price_amount
from tablewright.functions.text import tokenize_name
from tablewright.operators.learning import (
    predict_amount,
    predict_class,
    build_tokens,
    with_train_test_split,
)
from tablewright.sources.tables import ROW_ID


def predict_category(products: DataFrame) -> DataFrame:
    """Predict sub-categories from names, to impute nulls and detect misclassified products."""
    labelled = with_train_test_split(
        products.withColumnRenamed("sub_category", "label"), ROW_ID
    )
    features = build_tokens(tokenize_name(F.col("name")))
    return predict_class(labelled.select(ROW_ID, "split", "label", features))


def predict_list_price(listings: DataFrame) -> DataFrame:
    """Predict each raw listing's list price from its name and categories, for price imputation."""
    price = price_amount(F.col("actual_price"))
    labelled = with_train_test_split(
        listings.withColumn("label", F.when(price > 0, price)), ROW_ID
    )
    features = build_tokens(
        tokenize_name(F.col("name")), main="main_category", sub="sub_category"
    )
    return predict_amount(labelled.select(ROW_ID, "split", "label", features))
