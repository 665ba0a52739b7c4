"""Encoding decoded events as JSON and decoding them again gives the same rows."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import types as T

from lendflow.operators import loans as ops
from lendflow.schemas import DOCUMENTS
from tests.compare import multiset

STATE = T.StructType(
    [
        T.StructField("application_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("region", T.StringType()),
        T.StructField("amount", T.IntegerType()),
        T.StructField("term_months", T.IntegerType()),
        T.StructField("score", T.IntegerType()),
        T.StructField("risk_level", T.StringType()),
        T.StructField("documents", DOCUMENTS),
        T.StructField("decision_status", T.StringType()),
        T.StructField("submitted_at", T.StringType()),
    ]
)

texts = st.one_of(
    st.none(),
    st.text(max_size=12),
    st.sampled_from(["{braced}", "[bracketed]", "{\"a\": 1}", "ü ß 日本", 'quote " and \\ slash', ""]),
)
ints = st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1))
documents = st.one_of(
    st.none(),
    st.lists(st.one_of(st.none(), st.tuples(texts, texts)), max_size=4),
)
rows = st.tuples(texts, texts, texts, ints, ints, ints, texts, documents, texts, texts)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(rows, min_size=1, max_size=60))
def test_decode_undoes_encode(spark, values):
    state = spark.createDataFrame(values, STATE)
    back = ops.decode_records(ops.encode_events(state))
    assert back.where("corrupt").count() == 0
    assert multiset(back.select(*STATE.fieldNames()).collect()) == multiset(state.collect())
