"""Credit applications for outside analysts: pseudonyms instead of ids, and no rare combinations."""

from __future__ import annotations

import hashlib
import hmac
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that agree in these could point to a customer if only few share them.
TRAITS = ["region_code", "product_type", "term_months", "channel"]
RELEASED = [*TRAITS, "credit_score", "requested_amount", "decision_status"]


def pseudonym(customer_id: str, secret: bytes) -> str:
    """A key that stands for the customer and can't be worked out or checked without the secret."""
    return hmac.new(secret, customer_id.encode(), hashlib.sha256).hexdigest()


def anonymous_applications(clean: DataFrame, secret: bytes, least_customers: int = 5) -> DataFrame:
    """``clean`` without ids, and without rows whose traits fewer than ``least_customers`` share.

    A customer has the same ``customer_key`` in all rows and in every run with the same secret. The
    secret travels inside the function and not as a literal, which plans and event logs would show.
    """
    if len(secret) < 16:
        raise ValueError("the secret must have at least 16 bytes")

    @F.pandas_udf("string")
    def customer_key(ids: pd.Series) -> pd.Series:
        return ids.map({value: pseudonym(value, secret) for value in ids.unique()})

    shared = (
        clean.groupBy(*TRAITS)
        .agg(F.count_distinct("customer_id").alias("customers"))
        .where(F.col("customers") >= least_customers)
    )
    same = reduce(lambda a, b: a & b, (clean[c].eqNullSafe(shared[c]) for c in TRAITS))
    return clean.join(shared, same, "left_semi").select(
        customer_key("customer_id").alias("customer_key"), *RELEASED
    )
