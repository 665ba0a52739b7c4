"""lendflow: Spark jobs for a consumer-lending shop.

Four families of work, all written as DataFrame and Structured Streaming code:

* credit applications: cleaning, quarantine and grouped reports
  (``lendflow.operators.applications``, ``lendflow.plans.credit``);
* marketing calls: an all-or-nothing typed load keyed by ``call_id``, batch upserts,
  exports and call reports (``lendflow.operators.calls``, ``lendflow.plans.calls``);
* loan events: a topic of nested JSON messages decoded, flattened, quarantined and
  reduced to the latest state per application, in batch or as a checkpointed stream
  (``lendflow.operators.loans``, ``lendflow.plans.loans``, ``lendflow.streaming``);
* dashboard metrics over the flat loan table.

``lendflow.queries`` holds one ready-made function per named query; each takes a
session and the folder that holds the raw tables as Parquet.
"""

__version__ = "0.1.0"
