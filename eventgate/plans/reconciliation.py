"""Reconcile bronze rows against a deployment's downstream tables.

Tables are compared as multisets of full rows, so duplicates are counted. A bronze row repaired by a replay is
expected downstream in its repaired form.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate.functions.values import fingerprint
from eventgate.operators.stacking import union_with_label
from eventgate.plans.deployment import Deployment
from eventgate.plans.replay import REPAIRS_TABLE
from eventgate.session import materialize
from eventgate.sources.warehouse import load, save
from eventgate.streaming.bronze import BRONZE_TABLE
from eventgate.streaming.silver import BAD_TABLE, GOOD_TABLE

logger = logging.getLogger(__name__)

ORPHANS_TABLE = "reconciliation_orphans"


def reconcile(deployment: Deployment) -> DataFrame:
    """Return each source's row counts per layer and backlog, and save orphan rows that have no upstream match."""
    deployment.declare()
    row_counts = materialize(_count_rows_by_layer(deployment))
    orphans_table = deployment.warehouse.table(ORPHANS_TABLE)
    if not save(
        orphans_table,
        _find_orphans(row_counts),
        "Rows that their upstream table lacks.",
    ).isEmpty():
        logger.warning(
            "Some rows are missing from their upstream table; see %s.", ORPHANS_TABLE
        )

    is_routable = F.col("event_type").isin(*deployment.event_types).eqNullSafe(True)
    metrics = {
        "n_bronze": F.col("n_bronze"),
        "n_good": F.col("n_good"),
        "n_bad": F.col("n_bad"),
        "n_routed": F.col("n_routed"),
        "n_unvalidated": _excess_count(
            F.col("n_expected"), F.col("n_good") + F.col("n_bad")
        ),
        "n_unroutable": F.when(is_routable, 0).otherwise(F.col("n_good")),
        "n_awaiting_route": F.when(
            is_routable, _excess_count(F.col("n_good"), F.col("n_routed"))
        ).otherwise(0),
    }
    source_totals = row_counts.groupBy("source").agg(
        *(F.sum(count).alias(name) for name, count in metrics.items())
    )
    return source_totals.filter(F.col("n_bronze") > 0)


def _count_rows_by_layer(deployment: Deployment) -> DataFrame:
    """Count occurrences of each distinct row per layer, with one scan per table and one shuffle of row hashes."""
    layers = {
        BRONZE_TABLE: "bronze",
        GOOD_TABLE: "good",
        BAD_TABLE: "bad",
        "before": "before",
        "after": "after",
    }
    table_name = F.col("table_name")
    row_hash = fingerprint(deployment.warehouse.read(BRONZE_TABLE).columns).alias(
        "digest"
    )
    tables = deployment.warehouse.read_each(
        deployment.tables, "source", "event_id", "event_type", row_hash
    )
    if (repairs_table := deployment.warehouse.table(REPAIRS_TABLE)).was_written():
        tables |= {
            version: load(repairs_table).select(f"{version}.*")
            for version in ("before", "after")
        }
    return (
        union_with_label(tables, "table_name")
        .groupBy("source", "event_id", "event_type", "digest")
        .agg(
            *(
                F.count_if(table_name == name).alias(f"n_{layer}")
                for name, layer in layers.items()
            ),
            F.count_if(~table_name.isin(*layers)).alias("n_routed"),
        )
        .withColumn(
            "n_expected", F.col("n_bronze") - F.col("n_before") + F.col("n_after")
        )
    )


def _find_orphans(row_counts: DataFrame) -> DataFrame:
    return row_counts.select(
        "source",
        "event_id",
        "event_type",
        _excess_count(F.col("n_good") + F.col("n_bad"), F.col("n_expected")).alias(
            "n_not_in_bronze"
        ),
        _excess_count(F.col("n_routed"), F.col("n_good")).alias("n_not_in_good"),
    ).filter(F.col("n_not_in_bronze") + F.col("n_not_in_good") > 0)


def _excess_count(count: Column, baseline: Column) -> Column:
    return F.greatest(count - baseline, F.lit(0))
