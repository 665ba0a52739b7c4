"""Credit applications: cleaning, quarantine and grouped reports.

Cleaning is four predicates and nothing else: no deduplication, trimming or filling in. All
reports group the cleaned rows with partial (map-side) aggregation, so a customer or region
holding a large share of rows costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendflow.functions.aggregates import count_where, mean_half_up
from lendflow.schemas import APPLICATION_COLUMNS

SCORE_MIN, SCORE_MAX = 300, 900

# Names of the failed checks, in the order they are listed.
MISSING_APPLICATION_ID = "missing_application_id"
MISSING_CUSTOMER_ID = "missing_customer_id"
BAD_REQUESTED_AMOUNT = "bad_requested_amount"
BAD_CREDIT_SCORE = "bad_credit_score"


def _measure(df: DataFrame, name: str) -> Column:
    """A numeric column; text (as CSV inference gives for one bad cell) is read leniently."""
    c = F.col(name)
    if isinstance(df.schema[name].dataType, T.StringType):
        return c.try_cast("double")
    return c


def _present(df: DataFrame, name: str) -> Column:
    return F.col(name).isNotNull()


def _positive(df: DataFrame, name: str) -> Column:
    return _measure(df, name) > 0


def _between(df: DataFrame, name: str, lo: int, hi: int) -> Column:
    return _measure(df, name).between(lo, hi)


def require_present(df: DataFrame, *names: str) -> DataFrame:
    """Rows where every named column is non-NULL."""
    for name in names:
        df = df.where(_present(df, name))
    return df


def require_positive(df: DataFrame, name: str) -> DataFrame:
    """Rows where the column is > 0; NULL is dropped."""
    return df.where(_positive(df, name))


def require_between(df: DataFrame, name: str, lo: int, hi: int) -> DataFrame:
    """Rows where lo <= column <= hi; NULL is dropped."""
    return df.where(_between(df, name, lo, hi))


def _checks(df: DataFrame) -> list[tuple[str, Column]]:
    """(name, passes) per check; a NULL measure fails its check."""
    return [
        (MISSING_APPLICATION_ID, _present(df, "application_id")),
        (MISSING_CUSTOMER_ID, _present(df, "customer_id")),
        (BAD_REQUESTED_AMOUNT, F.coalesce(_positive(df, "requested_amount"), F.lit(False))),
        (
            BAD_CREDIT_SCORE,
            F.coalesce(_between(df, "credit_score", SCORE_MIN, SCORE_MAX), F.lit(False)),
        ),
    ]


def clean_applications(df: DataFrame) -> DataFrame:
    """Applications with both ids, a positive requested amount and a score in 300..900.

    The predicates reach the Parquet scan as pushed filters.
    """
    df = require_present(df, "application_id", "customer_id")
    df = require_positive(df, "requested_amount")
    return require_between(df, "credit_score", SCORE_MIN, SCORE_MAX)


def rejected_applications(df: DataFrame) -> DataFrame:
    """Applications that cleaning drops, with ``reasons``: the failed checks, in order.

    Together with ``clean_applications`` this partitions the input exactly.
    """
    checks = _checks(df)
    reasons = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in checks]))
    passed = checks[0][1]
    for _, ok in checks[1:]:
        passed = passed & ok
    return df.where(~passed).select(*df.columns, reasons.alias("reasons"))


# The four reports of the credit job. Keys first, then measures, in this order.


def applications_by_region(clean: DataFrame) -> DataFrame:
    return clean.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("applications_count"),
        F.sum("requested_amount").alias("total_requested_amount"),
        F.sum("approved_amount").alias("total_approved_amount"),
        mean_half_up("credit_score").alias("avg_credit_score"),
        mean_half_up("processing_time_sec").alias("avg_processing_time_sec"),
    )


def applications_by_risk(clean: DataFrame) -> DataFrame:
    return clean.groupBy("risk_level").agg(
        F.count(F.lit(1)).alias("applications_count"),
        mean_half_up("credit_score").alias("avg_credit_score"),
        F.sum("approved_amount").alias("total_approved_amount"),
    )


def decisions_by_product(clean: DataFrame) -> DataFrame:
    return clean.groupBy("product_type", "decision_status").agg(
        F.count(F.lit(1)).alias("applications_count"),
        F.sum("requested_amount").alias("total_requested_amount"),
        F.sum("approved_amount").alias("total_approved_amount"),
    )


def applications_by_channel(clean: DataFrame) -> DataFrame:
    return clean.groupBy("channel").agg(
        F.count(F.lit(1)).alias("applications_count"),
        mean_half_up("processing_time_sec").alias("avg_processing_time_sec"),
    )


# (report, keys, measures) of the four credit reports.
CREDIT_REPORTS = [
    (
        "applications_by_region",
        ["region_code"],
        [
            "applications_count",
            "total_requested_amount",
            "total_approved_amount",
            "avg_credit_score",
            "avg_processing_time_sec",
        ],
    ),
    ("applications_by_risk", ["risk_level"], ["applications_count", "avg_credit_score", "total_approved_amount"]),
    (
        "decisions_by_product",
        ["product_type", "decision_status"],
        ["applications_count", "total_requested_amount", "total_approved_amount"],
    ),
    ("applications_by_channel", ["channel"], ["applications_count", "avg_processing_time_sec"]),
]
REPORT_KEYS = ["region_code", "risk_level", "product_type", "decision_status", "channel"]
REPORT_MEASURES = [
    "applications_count",
    "total_requested_amount",
    "total_approved_amount",
    "avg_credit_score",
    "avg_processing_time_sec",
]


def credit_reports(clean: DataFrame) -> DataFrame:
    """The four credit reports stacked, tagged by ``report``, from a single scan and shuffle.

    One grouping-sets aggregation computes all four; ``grouping_id`` tells a report's NULL
    group apart from a column the report does not group by. Columns a report lacks are NULL.
    """
    sets = [keys for _, keys, _ in CREDIT_REPORTS]
    agg = clean.groupingSets(sets, *REPORT_KEYS).agg(
        F.count(F.lit(1)).alias("applications_count"),
        F.sum("requested_amount").alias("total_requested_amount"),
        F.sum("approved_amount").alias("total_approved_amount"),
        mean_half_up("credit_score").alias("avg_credit_score"),
        mean_half_up("processing_time_sec").alias("avg_processing_time_sec"),
        F.grouping_id(*REPORT_KEYS).alias("_set"),
    )
    n = len(REPORT_KEYS)
    report = None
    for name, keys, _ in CREDIT_REPORTS:
        gid = sum(1 << (n - 1 - REPORT_KEYS.index(k)) for k in REPORT_KEYS if k not in keys)
        hit = F.col("_set") == gid
        report = F.when(hit, F.lit(name)) if report is None else report.when(hit, F.lit(name))
    agg = agg.withColumn("report", report)
    cols = [F.col("report")] + [F.col(k) for k in REPORT_KEYS]
    for m in REPORT_MEASURES:
        owners = [name for name, _, measures in CREDIT_REPORTS if m in measures]
        cols.append(F.when(F.col("report").isin(*owners), F.col(m)).alias(m))
    return agg.select(*cols)


def report_from_stack(stacked: DataFrame, name: str) -> DataFrame:
    """One report's rows and columns (keys first) out of ``credit_reports``."""
    keys, measures = next((k, m) for n, k, m in CREDIT_REPORTS if n == name)
    return stacked.where(F.col("report") == name).select(*keys, *measures)


# Further reports over cleaned applications.


def duplicate_application_ids(raw: DataFrame) -> DataFrame:
    """Ids found in two or more raw rows, with their rows and distinct versions.

    A first pass counts rows per id over the id column alone (column-pruned, map-side
    combined). Only rows of repeated ids are then grouped by their whole row. While the repeated
    ids are few enough to broadcast, the wide shuffle carries just the duplicates; beyond that
    the semi join shuffles every row.
    NULLs compare equal, as in grouping.
    """
    ids = raw.select("application_id").where(F.col("application_id").isNotNull())
    repeated = (
        ids.groupBy("application_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    )
    rows = raw.join(repeated.select("application_id"), "application_id", "left_semi")
    per_version = rows.groupBy(*APPLICATION_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    return per_version.groupBy("application_id").agg(
        F.sum("_rows").alias("occurrences"),
        F.count(F.lit(1)).alias("distinct_versions"),
    )


def customer_application_summary(clean: DataFrame) -> DataFrame:
    return clean.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("applications_count"),
        F.sum("requested_amount").alias("total_requested_amount"),
        F.sum("approved_amount").alias("total_approved_amount"),
        count_where(F.col("decision_status") == "approved").alias("approved_count"),
        F.min("event_time").alias("first_event_time"),
        F.max("event_time").alias("last_event_time"),
    )


def top_customers_by_requested(clean: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` customers with the largest requested total; ties by customer_id ascending.

    ``orderBy().limit()`` runs as a per-partition top-n and a merge of n rows per partition;
    the numbering then sees only those n rows.
    """
    totals = clean.groupBy("customer_id").agg(
        F.sum("requested_amount").alias("total_requested_amount"),
        F.count(F.lit(1)).alias("applications_count"),
    )
    order = [F.col("total_requested_amount").desc_nulls_last(), F.col("customer_id").asc()]
    top = totals.orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank_no"),
        "customer_id",
        "total_requested_amount",
        "applications_count",
    )


def approx_customers_by_region(clean: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Rows and a HyperLogLog++ estimate of distinct customers per region."""
    return clean.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("applications_count"),
        F.approx_count_distinct("customer_id", rsd).alias("distinct_customers_estimate"),
    )


def requested_amount_quantiles(clean: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per product, approximate p50, p90 and p99 of requested amount (rank error <= n/accuracy)."""
    q = F.percentile_approx("requested_amount", [0.5, 0.9, 0.99], accuracy)
    return (
        clean.groupBy("product_type")
        .agg(F.count(F.lit(1)).alias("applications_count"), q.alias("_q"))
        .select(
            "product_type",
            "applications_count",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def application_totals_rollup(clean: DataFrame) -> DataFrame:
    """Totals per (region, product), per region and overall, labelled by ``grouping_level``.

    One grouping-sets aggregation computes all three levels in a single scan. A one-row guard
    with no amounts joins the input so that the overall row exists even for empty input; it
    is not counted, and the region-level groups it alone would create (count 0) are dropped.
    """
    rows = clean.select(
        "region_code", "product_type", "requested_amount", "approved_amount",
        F.lit(False).alias("_guard"),
    )
    guard = clean.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("region_code"),
        F.lit(None).cast("string").alias("product_type"),
        F.lit(None).cast(rows.schema["requested_amount"].dataType).alias("requested_amount"),
        F.lit(None).cast(rows.schema["approved_amount"].dataType).alias("approved_amount"),
        F.lit(True).alias("_guard"),
    )
    agg = (
        rows.unionByName(guard)
        .groupingSets(
            [["region_code", "product_type"], ["region_code"], []], "region_code", "product_type"
        )
        .agg(
            F.count_if(~F.col("_guard")).alias("applications_count"),
            F.sum("requested_amount").cast("long").alias("total_requested_amount"),
            F.sum("approved_amount").cast("long").alias("total_approved_amount"),
            F.grouping_id("region_code", "product_type").alias("_set"),
        )
    )
    level = (
        F.when(F.col("_set") == 0, F.lit("region_product"))
        .when(F.col("_set") == 1, F.lit("region"))
        .otherwise(F.lit("all"))
    )
    return agg.where((F.col("applications_count") > 0) | (F.col("_set") == 3)).select(
        level.alias("grouping_level"),
        "region_code",
        "product_type",
        "applications_count",
        "total_requested_amount",
        "total_approved_amount",
    )


def score_band_decisions(clean: DataFrame, width: int = 50) -> DataFrame:
    """Decision counts per credit-score band of ``width`` points; the top band holds 900."""
    last_low = SCORE_MIN + ((SCORE_MAX - SCORE_MIN) // width - 1) * width
    low = F.least(
        F.lit(SCORE_MIN) + F.floor((F.col("credit_score") - SCORE_MIN) / width).cast("int") * width,
        F.lit(last_low),
    )
    counts = (
        clean.select(low.alias("band_low"), "decision_status")
        .groupBy("band_low", "decision_status")
        .agg(F.count(F.lit(1)).alias("applications_count"))
    )
    band = Window.partitionBy("band_low")
    return counts.select(
        F.col("band_low").cast("int").alias("band_low"),
        F.when(F.col("band_low") == last_low, F.lit(SCORE_MAX))
        .otherwise(F.col("band_low") + width - 1)
        .cast("int")
        .alias("band_high"),
        "decision_status",
        "applications_count",
        (F.col("applications_count") / F.sum("applications_count").over(band)).alias("band_share"),
    )


def approval_rate_by_region(clean: DataFrame) -> DataFrame:
    """Share of applications approved and share of requested money approved, per region."""
    agg = clean.groupBy("region_code").agg(
        F.count(F.lit(1)).alias("applications_count"),
        count_where(F.col("decision_status") == "approved").alias("approved_count"),
        F.sum("approved_amount").alias("_approved"),
        F.sum("requested_amount").alias("_requested"),
    )
    return agg.select(
        "region_code",
        "applications_count",
        "approved_count",
        (F.col("approved_count") / F.col("applications_count")).alias("approval_rate"),
        F.when(F.col("_requested") != 0, F.col("_approved") / F.col("_requested")).alias(
            "amount_approval_rate"
        ),
    )


def daily_application_volume(clean: DataFrame) -> DataFrame:
    """Per UTC calendar day: applications, money totals and exact distinct customers.

    The distinct count groups by (day, customer) first with partial aggregation, so a
    customer with many applications is reduced per task before the shuffle.
    """
    return (
        clean.withColumn("day", F.to_date("event_time"))
        .groupBy("day")
        .agg(
            F.count(F.lit(1)).alias("applications_count"),
            F.sum("requested_amount").alias("total_requested_amount"),
            F.sum("approved_amount").alias("total_approved_amount"),
            F.count_distinct("customer_id").alias("distinct_customers"),
        )
    )
