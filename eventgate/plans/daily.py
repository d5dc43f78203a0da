"""Daily job that previews the trips table and refreshes the pipeline in a single namespace."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame

from eventgate.plans.deployment import Deployment
from eventgate.sources.catalog import preview


def run_daily(deployment: Deployment, trips_table: str) -> dict[str, DataFrame]:
    """Preview ten trips and, on success, preview five and refresh all tables. Return all outputs keyed by name.

    The last two tasks run concurrently. Each completes even if the other fails, and a failure in either is raised.
    """
    warehouse = deployment.warehouse
    spark = warehouse.spark
    namespace = warehouse.namespace
    outputs = {"preview_10": preview(spark, namespace, trips_table, 10)}
    with ThreadPoolExecutor(max_workers=1) as pool:
        preview_future = pool.submit(
            inheritable_thread_target(spark)(preview), spark, namespace, trips_table, 5
        )
        deployment.refresh()
    outputs["preview_5"] = preview_future.result()
    return outputs | {name: warehouse.read(name) for name in deployment.tables}
