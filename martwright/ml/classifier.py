"""Logistic regression classifier shared by the risk models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from martwright.runtime.scratch import materialize


def with_predicted_probability(
    df: DataFrame,
    train_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Fit a model for the boolean `label_col` on `train_df`, and add its predicted probability to `df` as `output_col`.

    The L2 penalty acts as a fixed prior on each weight, so it stabilizes small training sets and has little
    effect on large ones. If either class is missing from the training set, every row gets the smoothed base rate.
    """
    train_df = materialize(
        train_df.select(*feature_cols, col(label_col).cast("double").alias("label"))
    )
    n_examples, n_positives = train_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if n_positives in (0, n_examples):
        return df.withColumn(output_col, lit((n_positives + 1) / (n_examples + 2)))

    assembler = VectorAssembler(inputCols=list(feature_cols), outputCol="features")
    estimator = LogisticRegression(regParam=10 / n_examples, maxIter=50, tol=1e-5)
    scored_df = estimator.fit(assembler.transform(train_df)).transform(
        assembler.transform(df)
    )
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )
