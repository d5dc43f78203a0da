"""Sketch and model queries. Results are approximate, so tests check error bounds instead of comparing against SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.models import constraints, event_type, prices, volume
from eventgate.operators.validation import filter_valid_rows
from eventgate.queries.datasets import (
    HISTORY_CUTOFF,
    is_historical,
    create_warehouse,
    read,
)
from eventgate.reports import sketches
from eventgate.retail import (
    CATEGORICAL_PATHS,
    EVENT_TYPES,
    HIGH_CARDINALITY_KEYS,
    NUMERIC_PATHS,
    order_field,
)
from eventgate.sources.warehouse import save


def approx_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save daily sketches of events, orders and customers, and estimate daily and cumulative distinct counts."""
    daily_df = sketches.build_daily_key_sketches(
        read(spark, data_dir), HIGH_CARDINALITY_KEYS
    )
    return sketches.estimate_key_cardinality(
        save(
            create_warehouse(spark).table("key_sketches"),
            daily_df,
            "Distinct keys per day.",
        )
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order total quantiles per event type and currency, as a basis for range expectations."""
    return sketches.estimate_order_value_quantiles(read(spark, data_dir))


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot keys in the feed, such as guest accounts, high-volume stores and placeholder IDs."""
    return sketches.find_hot_keys(
        read(spark, data_dir),
        HIGH_CARDINALITY_KEYS | {"store_id": "payload.order.store_id"},
    )


def learn_volume_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a daily volume baseline per producer on historical data, and flag days with abnormally low or high volume."""
    is_training = F.col("landing_day") < F.lit(HISTORY_CUTOFF).cast("date")
    volumes = volume.daily_volumes(read(spark, data_dir))
    model = volume.fit(volumes.filter(is_training))
    scored = volume.score(
        volumes,
        save(
            create_warehouse(spark).table(volume.MODEL_TABLE),
            model,
            "Normal daily volumes.",
        ),
    )
    return scored.select(
        *volumes.columns,
        is_training.alias("is_training"),
        *scored.drop(*volumes.columns).columns,
    )


def learn_missing_event_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the type of events missing only that field, and of held-out labelled events to measure accuracy."""
    warehouse = create_warehouse(spark)
    events = event_type.filter_usable_events(read(spark, data_dir))
    model = event_type.fit(events.filter(is_historical()))
    saved_model = save(
        warehouse.table(event_type.MODEL_TABLE),
        model,
        "The likeliest type for each kind of payload.",
    )

    is_held_out = F.col("event_type").isin(*EVENT_TYPES) & ~is_historical()
    columns = ("event_id", order_field("order_id"), "event_type")
    predictions = event_type.predict(
        events.filter(is_held_out | F.col("event_type").isNull()), saved_model, columns
    )
    proposals = save(
        warehouse.table("event_type_proposals"),
        predictions,
        "Event types proposed from payloads.",
    )
    accuracy = event_type.accuracy_by_type(proposals)
    save(
        warehouse.table(event_type.ACCURACY_TABLE),
        accuracy,
        "Accuracy on held-out events of each type.",
    ).show()
    return proposals


def learn_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit baseline unit prices on historical data, and flag later line items that deviate by a factor of ten."""
    events = read(spark, data_dir)
    model = prices.fit(prices.priced_line_items(events.filter(is_historical())))
    saved_model = save(
        create_warehouse(spark).table(prices.MODEL_TABLE), model, "Usual unit prices."
    )
    return prices.score(
        prices.priced_line_items(events.filter(~is_historical())), saved_model
    ).drop("category")


def suggest_expectations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer range and allowed-value SQL expectations from historical data, and count later events that fail each."""
    events = filter_valid_rows(read(spark, data_dir))
    model = constraints.fit(
        events.filter(is_historical()), NUMERIC_PATHS + CATEGORICAL_PATHS
    )
    saved_model = save(
        create_warehouse(spark).table(constraints.MODEL_TABLE),
        model,
        "Suggested expectations.",
    )
    return constraints.score(events.filter(~is_historical()), saved_model)
