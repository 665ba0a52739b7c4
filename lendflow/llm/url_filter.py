"""URL filters: explicit rules first, then a logistic regression on character n-grams.

The classifier sees the hashed character n-grams of a URL's host and path and is trained from a
small table of labelled URLs. Everything runs as DataFrame operations and Spark ML in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, NGram
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendflow.llm.urls import host_of, path_of

NGRAM_LENGTH = 4
FEATURES = 1 << 15
#: Labelled URLs of each class that the classifier is fitted on, at most.
TRAINING_ROWS = 10_000


@dataclass(frozen=True)
class UrlRule:
    """Decides for a host with its subdomains, where the path starts with the rule's path."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def text(self) -> str:
        return self.host + self.path

    def fits(self, host: Column, path: Column) -> Column:
        within = (host == self.host) | F.endswith(host, F.lit(f".{self.host}"))
        return within & F.startswith(path, F.lit(self.path))


def matching_rule(rules: Sequence[UrlRule], host: Column, path: Column) -> Column:
    """The longest rule that fits, as ``struct<rule, verdict>``; NULL if none does."""
    chosen = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda rule: len(rule.text)):
        named = F.struct(F.lit(rule.text).alias("rule"), F.lit(rule.verdict).alias("verdict"))
        chosen = F.when(rule.fits(host, path), named).otherwise(chosen)
    return chosen


def url_characters(url: str) -> Column:
    """The characters of host and path between two marks, so that n-grams see where they end."""
    return F.split(F.concat(F.lit("^"), host_of(url), path_of(url), F.lit("$")), "")


def fit_url_model(labelled: DataFrame, training_rows: int = TRAINING_ROWS) -> PipelineModel | None:
    """A classifier from the rows ``url, unwanted``; None if either class is missing.

    At most ``training_rows`` rows of each class are used, chosen by the hash of their URL.
    """
    ranked = labelled.where("url IS NOT NULL AND unwanted IS NOT NULL").orderBy(F.xxhash64("url"), "url")
    classes = [ranked.where(F.col("unwanted") == value).limit(training_rows) for value in (True, False)]
    counts = [rows.count() for rows in classes]
    if not all(counts):
        return None
    weight = F.when(F.col("unwanted"), 1 / counts[0]).otherwise(1 / counts[1])
    rows = classes[0].union(classes[1]).select(
        url_characters("url").alias("url_characters"),
        F.col("unwanted").cast("double").alias("label"),
        (weight * sum(counts)).alias("weight"),
    )
    steps = [
        NGram(n=NGRAM_LENGTH, inputCol="url_characters", outputCol="url_ngrams"),
        HashingTF(numFeatures=FEATURES, binary=True, inputCol="url_ngrams", outputCol="url_features"),
        LogisticRegression(
            featuresCol="url_features",
            weightCol="weight",
            regParam=0.01,
            maxIter=30,
            rawPredictionCol="url_margin",
            probabilityCol="url_probability",
            predictionCol="url_unwanted",
        ),
    ]
    return Pipeline(stages=steps).fit(rows)


MODEL_COLUMNS = (
    "url_characters", "url_ngrams", "url_features", "url_margin", "url_probability", "url_unwanted"
)


def judge_urls(
    pages: DataFrame, model: PipelineModel | None, rules: Sequence[UrlRule] = (), url: str = "url"
) -> DataFrame:
    """``pages`` with ``host, path, rule`` and ``verdict`` (``allow`` or ``block``).

    The longest fitting rule decides and is named in ``rule``; elsewhere the classifier does.
    Without a classifier, and for URLs without a host, such rows are allowed. Every row is kept,
    and input columns with these names are replaced.
    """
    kept = pages.drop(*MODEL_COLUMNS, "host", "path", "rule", "verdict")
    judged = kept.withColumns({"host": host_of(url), "path": path_of(url)})
    if model is None:
        judged = judged.withColumn("url_unwanted", F.lit(0.0))
    else:
        judged = model.transform(judged.withColumn("url_characters", url_characters(url)))
    learned = F.when((F.col("url_unwanted") == 1) & (F.col("host") != ""), "block").otherwise("allow")
    chosen = matching_rule(rules, F.col("host"), F.col("path"))
    return (
        judged.withColumn("chosen_rule", chosen)
        .withColumns({"rule": F.col("chosen_rule.rule"), "verdict": F.coalesce("chosen_rule.verdict", learned)})
        .drop("chosen_rule", *MODEL_COLUMNS)
    )
