"""Helpers that fit MLlib models on DataFrame columns and append the predictions as a column.

String columns are treated as categorical. Feature hashing maps them into a fixed-size vector, so no
vocabulary is collected and a category unseen in training has no effect. Numeric features should
be roughly unit scale, since all coefficients are regularized equally.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    from_json,
    least,
    lit,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

ESTIMATE = "estimate"

_NUM_HASHED_FEATURES = 2**16
_MAX_ITERATIONS = 50
_TOLERANCE = 1e-4


def estimate_probability(
    train_df: DataFrame,
    score_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    l2_penalty: float = 2.0,
) -> DataFrame:
    """Add to `score_df` the probability that `label_col` is true, using logistic regression.

    `l2_penalty` shrinks the coefficients towards 0. Its effect decreases as the training set grows.
    """
    row_count, positive_count = train_df.agg(count("*"), count_if(label_col)).first()
    if positive_count in (0, row_count):
        return score_df.withColumn(
            ESTIMATE, lit((positive_count + 1) / (row_count + 2))
        )
    estimator = LogisticRegression(
        regParam=l2_penalty / row_count, **_get_solver_params()
    )
    model = estimator.fit(
        _hash_features(train_df, feature_cols).withColumn(
            "label", col(label_col).cast("double")
        )
    )
    predictions = model.transform(_hash_features(score_df, feature_cols))
    return predictions.select(
        *score_df.columns, vector_to_array("probability")[1].alias(ESTIMATE)
    )


def estimate_value(
    train_df: DataFrame,
    score_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    l2_penalty: float = 1.0,
) -> DataFrame:
    """Add to `score_df` a prediction of the numeric `label_col`, using ridge regression."""
    row_count, min_label, max_label = train_df.agg(
        count("*"), F.min(label_col), F.max(label_col)
    ).first()
    if min_label == max_label:
        return score_df.withColumn(ESTIMATE, lit(float(min_label or 0)))
    estimator = LinearRegression(
        labelCol=label_col, regParam=l2_penalty / row_count, **_get_solver_params()
    )
    predictions = estimator.fit(_hash_features(train_df, feature_cols)).transform(
        _hash_features(score_df, feature_cols)
    )
    return predictions.select(*score_df.columns, col("prediction").alias(ESTIMATE))


def estimate_count(
    train_df: DataFrame,
    score_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    max_growth: float,
) -> DataFrame:
    """Add to `score_df` the expected count, using Poisson regression on numeric features.

    Predictions are capped at `max_growth` times the largest `label_col` in `train_df`, since a
    trend fitted to a sudden spike would grow without bound.
    """
    row_count, max_label = train_df.agg(count("*"), F.max(label_col)).first()
    if not max_label:
        return score_df.withColumn(ESTIMATE, lit(0.0))
    assemble = VectorAssembler(
        inputCols=list(feature_cols), outputCol="features"
    ).transform
    estimator = GeneralizedLinearRegression(
        family="poisson", labelCol=label_col, regParam=0.01 / row_count, tol=_TOLERANCE
    )
    predictions = estimator.fit(assemble(train_df)).transform(assemble(score_df))
    capped_prediction = least("prediction", lit(max_growth * max_label))
    return predictions.select(*score_df.columns, capped_prediction.alias(ESTIMATE))


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector column from ascending `indices` and their `values`.

    Spark has no built-in function for this, but it can parse one from JSON without leaving the JVM.
    """
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector_struct = struct(
        *(value.alias(name) for name, value in fields.items())
    ).alias("vector")
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector_struct)), schema)["vector"]


def assign_clusters(
    df: DataFrame, vector_col: str, num_clusters: int, num_runs: int = 3
) -> DataFrame:
    """Add a `cluster` column from the lowest-cost of `num_runs` k-means fits on `vector_col`.

    The input is scanned many times, so materialize it first. The centroids are dense vectors.
    """
    if df.isEmpty():
        return df.withColumn("cluster", lit(0))
    # The default solver fails when there are fewer distinct points than clusters.
    estimator = KMeans(
        k=num_clusters,
        featuresCol=vector_col,
        predictionCol="cluster",
        tol=1e-3,
        solver="row",
    )
    models = [estimator.setSeed(seed).fit(df) for seed in range(num_runs)]
    return min(models, key=lambda model: model.summary.trainingCost).transform(df)


def _get_solver_params() -> dict[str, object]:
    return {"standardization": False, "maxIter": _MAX_ITERATIONS, "tol": _TOLERANCE}


def _hash_features(df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    hasher = FeatureHasher(
        inputCols=list(feature_cols), numFeatures=_NUM_HASHED_FEATURES
    )
    return hasher.setOutputCol("features").transform(df)
