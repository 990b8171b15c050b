"""Connected components of a bipartite record-key graph, by iterative min-label propagation.

Records sharing a key are linked; components are taken transitively. Each round
computes, per key, the smallest label of its records, then gives each record the
smallest label among its keys, and then the label of that label (pointer jumping),
so a long chain of links collapses in a logarithmic number of rounds. Links are
never expanded into record pairs, so a key held by a third of all records costs
one grouped aggregate, not a quadratic join.

Keys held by a single record cannot link anything and are dropped before the
rounds start, so the rounds only touch records that share a key with another;
all other records are their own components. Rounds continue until no label changes (no
iteration cap: the answer is always exact).

Every table that is aggregated by a key and then joined on it is written out first
(``materialize``). That cuts lineage, and it lets Spark split the join where one key or
one component holds a large share of the records; it can't split a join whose input was
grouped by the join key in the same job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kassaflow.operators.sequence import materialize


def connected_components(records: DataFrame, edges: DataFrame, record: str = "id") -> DataFrame:
    """``record, component`` where component is the smallest record id in its component.

    ``records`` has one column ``record``; ``edges`` has columns ``record`` and
    ``key`` (one row per record and key it holds). Records without keys are their
    own components.
    """
    edges = materialize(edges.select(F.col(record).alias("__r"), F.col("key").alias("__k")).distinct(), "edges")
    shared = materialize(edges.groupBy("__k").agg(F.count(F.lit(1)).alias("__holders")).where("__holders >= 2")
                         .select("__k"), "shared_keys")
    edges = materialize(edges.join(shared, "__k", "left_semi"), "edges")
    labels = materialize(edges.select("__r").distinct().select("__r", F.col("__r").alias("__label")), "labels")
    while True:
        key_labels = materialize(edges.join(labels, "__r", "inner").groupBy("__k")
                                 .agg(F.min("__label").alias("__key_label")), "key_labels")
        offered = (edges.join(key_labels, "__k", "inner").groupBy("__r")
                   .agg(F.min("__key_label").alias("__offer")))
        proposed = materialize(labels.join(offered, "__r", "left").select(
            "__r", F.least("__label", F.coalesce("__offer", "__label")).alias("__prop"), "__label"), "proposed")
        # Pointer jumping: a record's label is a record of the same component, so
        # taking that record's proposed label is also safe and halves chain lengths.
        jump = proposed.select(F.col("__r").alias("__target"), F.col("__prop").alias("__jump"))
        step = (proposed.join(jump, proposed["__prop"] == jump["__target"], "left")
                .select("__r", F.least("__prop", F.coalesce("__jump", "__prop")).alias("__new"), "__label"))
        step = materialize(step, "labels")
        changed = step.where(F.col("__new") < F.col("__label")).limit(1).count()
        labels = step.select("__r", F.col("__new").alias("__label"))
        if changed == 0:
            break
    everyone = records.select(F.col(record).alias("__r")).distinct()
    found = everyone.join(labels, "__r", "left")
    return found.select(F.col("__r").alias(record), F.coalesce("__label", "__r").alias("component"))
