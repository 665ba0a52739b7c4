"""Approval model: the chance that a cleaned application is approved rather than rejected.

A logistic regression trained with Spark ML on every approved or rejected application, then
applied to the same rows. Features are built with built-in expressions (no indexing pass):
the credit score and its square, the risk level (case and padding folded) as indicators and
their interaction with the score, the log of the requested amount, the term, and indicators
for product and channel. Decision, approved amount, ids and the review flag are not used.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Category values that get an indicator column each; anything else, NULL included, gets none.
RISK_LEVELS = ["low", "medium", "high"]
PRODUCT_TYPES = ["cash_loan", "credit_card", "mortgage", "car_loan"]
CHANNELS = ["mobile", "web", "office", "partner"]


def _indicator(c, value: str):
    return F.coalesce(c == F.lit(value), F.lit(False)).cast("double")


def approval_features(df: DataFrame) -> DataFrame:
    """Adds ``features`` (a vector) built from the application columns."""
    score = (F.col("credit_score").cast("double") - 600.0) / 100.0
    risk = F.lower(F.trim(F.col("risk_level")))
    cols = {
        "f_score": score,
        "f_score_sq": score * score,
        "f_log_amount": F.log1p(F.greatest(F.col("requested_amount").cast("double"), F.lit(0.0))),
        "f_term": F.coalesce(F.col("term_months").cast("double"), F.lit(0.0)) / 12.0,
        "f_term_missing": F.col("term_months").isNull().cast("double"),
    }
    for level in RISK_LEVELS:
        cols[f"f_risk_{level}"] = _indicator(risk, level)
        cols[f"f_risk_{level}_score"] = _indicator(risk, level) * score
    for p in PRODUCT_TYPES:
        cols[f"f_product_{p}"] = _indicator(F.col("product_type"), p)
    for ch in CHANNELS:
        cols[f"f_channel_{ch}"] = _indicator(F.col("channel"), ch)
    staged = df.select("*", *[expr.alias(name) for name, expr in cols.items()])
    return VectorAssembler(inputCols=list(cols), outputCol="features").transform(staged)


def decided_applications(clean: DataFrame) -> DataFrame:
    """Cleaned applications that were approved or rejected, with ``label`` 1.0 for approved."""
    return clean.where(F.col("decision_status").isin("approved", "rejected")).withColumn(
        "label", (F.col("decision_status") == "approved").cast("double")
    )


def fit_approval_model(features: DataFrame, max_iter: int = 30, reg_param: float = 1e-4):
    """A logistic regression fitted on rows with ``features`` and ``label``."""
    return LogisticRegression(
        featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg_param
    ).fit(features)


def score_approvals(model, features: DataFrame) -> DataFrame:
    """application_id, decision_status and the model's approval probability per row."""
    return model.transform(features).select(
        "application_id",
        "decision_status",
        vector_to_array(F.col("probability"))[1].alias("approval_probability"),
    )


def approval_model(clean: DataFrame, max_iter: int = 30, reg_param: float = 1e-4) -> DataFrame:
    """Fit on approved/rejected cleaned applications and score each of them (repeats included)."""
    features = approval_features(decided_applications(clean))
    return score_approvals(fit_approval_model(features, max_iter, reg_param), features)
