"""Logistic-regression purchase classifier on MLlib.

Features are assembled unscaled (age, then balance); MLlib standardises
internally for the optimiser and reports weights on the original scale.  The
fit has no regularisation and an intercept, so on full-rank, non-separable
data it converges to the unique maximum-likelihood optimum; a tight tolerance
gets there within a few dozen L-BFGS iterations.

Scoring does not go through ``model.transform``: the fitted weights become
literals in a Catalyst expression, ``margin = b + w . x``, so scoring stays in
generated code and any table with the feature columns can be scored.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURE_COLUMNS = ("edad", "saldo")


@dataclass(frozen=True)
class FitSettings:
    """Optimiser settings.  The defaults reach the optimum well within tolerance."""

    max_iter: int = 100
    tol: float = 1e-10
    handle_invalid: str = "error"


def assemble(df: DataFrame, columns: Sequence[str] = FEATURE_COLUMNS, handle_invalid: str = "error") -> DataFrame:
    """Add ``features``: a vector of ``columns`` as doubles, unscaled, in that order.

    ``handle_invalid='error'`` makes a NULL or NaN feature fail the job.
    """
    return VectorAssembler(
        inputCols=list(columns), outputCol="features", handleInvalid=handle_invalid
    ).transform(df)


def fit(
    train: DataFrame,
    columns: Sequence[str] = FEATURE_COLUMNS,
    label: str = "label",
    settings: FitSettings = FitSettings(),
) -> LogisticRegressionModel:
    """Fit a binary logistic regression with intercept and no regularisation."""
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=label,
        maxIter=settings.max_iter,
        tol=settings.tol,
        regParam=0.0,
        elasticNetParam=0.0,
        fitIntercept=True,
        family="binomial",
    )
    data = assemble(train.select(*columns, F.col(label).cast("double").alias(label)), columns, settings.handle_invalid)
    return lr.fit(data)


def weights_of(model: LogisticRegressionModel) -> tuple[float, list[float]]:
    """(intercept, weights) of a fitted binary model."""
    return float(model.intercept), [float(w) for w in model.coefficients.toArray()]


def margin_expr(intercept: float, weights: Sequence[float], columns: Sequence[str] = FEATURE_COLUMNS) -> Column:
    """``intercept + sum(w_i * x_i)`` with the weights as literals."""
    expr = F.lit(float(intercept))
    for w, c in zip(weights, columns):
        expr = expr + F.lit(float(w)) * F.col(c).cast("double")
    return expr


def probability_expr(margin: Column) -> Column:
    """``1 / (1 + exp(-margin))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def score(df: DataFrame, intercept: float, weights: Sequence[float], columns: Sequence[str] = FEATURE_COLUMNS) -> DataFrame:
    """Add margin, probability and prediction (1 when probability > 0.5; 0.5 gives 0)."""
    scored = df.withColumn("margin", margin_expr(intercept, weights, columns))
    scored = scored.withColumn("probability", probability_expr(F.col("margin")))
    return scored.withColumn("prediction", (F.col("probability") > F.lit(0.5)).cast("int"))


def label_counts(scored: DataFrame, label_col: str = "label") -> tuple[int, int, int]:
    """(rows, label-1 rows, label-0 rows) of a scored table, in one pass."""
    row = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col(label_col) == 1, 1)).alias("pos"),
        F.count(F.when(F.col(label_col) == 0, 1)).alias("neg"),
    ).first()
    return int(row["n"]), int(row["pos"]), int(row["neg"])


def roc_auc(
    scored: DataFrame,
    score_col: str = "margin",
    label_col: str = "label",
    num_bins: int = 0,
    counts: tuple[int, int] | None = None,
) -> float | None:
    """Area under the ROC curve of ``score_col`` against a 0/1 label.

    ``num_bins=0`` is exact: equal scores form one point of the curve, so ties
    count half (the Mann-Whitney statistic).  A positive ``num_bins``
    down-samples the curve as the stock evaluator does by default.  Returns
    None when one of the two labels is absent.  ``counts`` is (label-1 rows,
    label-0 rows) when the caller already has them, which saves a pass.
    """
    pos, neg = counts if counts is not None else label_counts(scored, label_col)[1:]
    if not pos or not neg:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, metricName="areaUnderROC", numBins=num_bins
    )
    # Adding 0.0 turns -0.0 into 0.0: the evaluator groups equal scores by
    # their bits, and the two zeros must form one tied point of the curve.
    score = F.col(score_col).cast("double") + F.lit(0.0)
    pairs = scored.select(score.alias(score_col), F.col(label_col).cast("double").alias(label_col))
    return float(evaluator.evaluate(pairs))
