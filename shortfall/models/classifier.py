"""Logistic regression shared by both risk models."""

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr

# L2 penalty strength, in units of examples. It is fixed, so its effect shrinks as the training set grows.
_REGULARIZATION = 1.0


def fit_probability_column(
    examples: DataFrame, features: Sequence[str], label_col: str, prior_sql: str
) -> Column:
    """Fit boolean `label_col` on the SQL expressions `features` and return the probability as a native column.

    `prior_sql` selects a few synthetic examples of both classes, which are always added to the training set. They are
    negligible next to real data, but act as a prior when the training data is empty or has only one class.
    """
    feature_array = expr(f"CAST(array({', '.join(features)}) AS array<double>)")
    columns = [
        array_to_vector(feature_array).alias("features"),
        col(label_col).cast("double").alias("label"),
    ]
    training_df = examples.select(*columns).union(
        examples.sparkSession.sql(prior_sql).coalesce(1).select(*columns)
    )
    model = LogisticRegression(
        regParam=_REGULARIZATION / training_df.count(), maxIter=25, tol=1e-5
    ).fit(training_df)
    terms = [
        f"{float(weight)!r}D * ({feature})"
        for weight, feature in zip(model.coefficients.toArray(), features)
    ]
    log_odds = expr(" + ".join(terms)) + model.intercept
    # The last digits depend on the order in which tasks aggregate gradients, so round for reproducibility.
    return F.round(1 / (1 + exp(-log_odds)), 6)
