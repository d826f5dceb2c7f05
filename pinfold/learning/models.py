"""Spark ML helpers for training on historical rows and scoring the remaining rows.

Examples have numeric features, a ``tokens`` array of categorical features, a ``label`` and an
``is_training`` flag. Models are fitted on training rows only. Tokens use feature hashing rather than
a vocabulary, so even the rarest tokens are included.
"""

from collections.abc import Callable, Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pinfold.scale.checkpoints import materialize_with_stats, new_scratch_path
from pinfold.settings import Settings

MAX_ITERATIONS = 30
TOLERANCE = 1e-4

# L2 regularization strength, expressed in training rows. Its effect decreases as the training set grows.
PRIOR_ROWS = 3.0


def hash_tokens(df: DataFrame) -> DataFrame:
    """Hash ``tokens`` into a sparse binary feature vector in the ``present`` column."""
    n_buckets = Settings.of(df.sparkSession).token_buckets
    return HashingTF(
        inputCol="tokens", outputCol="present", numFeatures=n_buckets, binary=True
    ).transform(df)


def _without_summary(model: Model, spark: SparkSession) -> Model:
    """Save and reload a model to drop its training summary.

    The summary references the SparkSession, which cannot be serialized to tasks.
    """
    path = new_scratch_path(spark, "model")
    model.save(path)
    return type(model).load(path)


def _fit_and_score(
    examples: DataFrame,
    numeric_cols: Sequence[str],
    estimator: Estimator,
    score: Column,
    baseline_fn: Callable[[int, float], float],
) -> DataFrame:
    """Fit the estimator on the training rows and score the remaining rows.

    If the training set is empty or its labels are constant, use ``baseline_fn(count, sum)`` as the score.
    """
    label = F.when(F.col("is_training"), F.col("label"))
    # Each solver iteration runs one task per partition, so rebalance into a few evenly sized partitions.
    rebalanced = examples.hint("rebalance")
    dataset = materialize_with_stats(
        rebalanced,
        n=F.count(label),
        sum=F.sum(label),
        varies=F.min(label) < F.max(label),
    )
    n_train = dataset.figures["n"]
    if not dataset.figures["varies"]:
        baseline = baseline_fn(n_train, dataset.figures["sum"] or 0.0)
        return dataset.frame.where("NOT is_training").withColumn(
            "score", F.lit(baseline)
        )
    assembled = VectorAssembler(
        inputCols=[*numeric_cols, "present"], outputCol="features"
    ).transform(hash_tokens(dataset.frame))
    # Standardization would weaken regularization for rare tokens, which need it most.
    estimator.setParams(
        regParam=PRIOR_ROWS / n_train,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=TOLERANCE,
    )
    model = _without_summary(
        estimator.fit(assembled.where("is_training")), examples.sparkSession
    )
    return model.transform(assembled.where("NOT is_training")).select(
        *examples.columns, score.alias("score")
    )


def classify(examples: DataFrame, numeric_cols: Sequence[str]) -> DataFrame:
    """Fit a logistic regression and return non-training rows with the probability of label 1 as ``score``."""
    probability = vector_to_array(F.col("probability"))[1]
    return _fit_and_score(
        examples,
        numeric_cols,
        LogisticRegression(),
        probability,
        lambda n, n_pos: (n_pos + 1) / (n + 2),
    )


def regress(
    examples: DataFrame, numeric_cols: Sequence[str], default: float
) -> DataFrame:
    """Fit a linear regression and return non-training rows with the prediction as ``score``.

    The score falls back to ``default`` if there are no training rows.
    """
    estimator = LinearRegression(solver="l-bfgs")
    prediction = F.col("prediction")
    return _fit_and_score(
        examples,
        numeric_cols,
        estimator,
        prediction,
        lambda n, total: total / n if n else default,
    )
