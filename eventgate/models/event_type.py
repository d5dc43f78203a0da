"""Event type prediction from the payload alone.

The model is a hierarchy of categorical distributions: global, per order status, and per status combined with payment,
shipment and line item features. Each level is the Dirichlet prior for the next, so rare combinations are smoothed
towards the status-level distribution and unseen ones fall back to it. Training takes one counting pass, and scoring
takes two lookups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventgate.operators.joins import lookup
from eventgate.operators.validation import DEFAULT_RULES, Rules, filter_valid_rows
from eventgate.retail import EVENT_TYPES, order_field
from eventgate.session import materialize

MODEL_TABLE = "event_type_model"
ACCURACY_TABLE = "event_type_accuracy"


def filter_usable_events(events: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Return the events that pass validation, treating ``event_type`` as optional."""
    required = [name for name in rules.required if name != "event_type"]
    return filter_valid_rows(events, Rules(required, (), rules.rescue_column))


def fit(
    events: DataFrame, labels: Sequence[str] = EVENT_TYPES, prior_weight: float = 2.0
) -> DataFrame:
    """Fit on events whose type is in ``labels``. Each level adds ``prior_weight`` pseudo-counts to the next."""
    labels = sorted(labels)
    by_detail = materialize(
        events.filter(F.col("event_type").isin(labels))
        .groupBy(*_context_keys())
        .agg(
            F.array(
                *(F.count_if(F.col("event_type") == label) for label in labels)
            ).alias("counts")
        )
    )
    total_counts = F.array(
        *(F.zeroifnull(F.sum(F.col("counts")[index])) for index in range(len(labels)))
    ).alias("counts")

    def smooth_counts(prior: Column) -> Column:
        total_weight = F.aggregate(
            "counts", F.lit(prior_weight), lambda acc, count: acc + count
        )
        return F.zip_with(
            "counts",
            prior,
            lambda count, prior_prob: (count + prior_weight * prior_prob)
            / total_weight,
        ).alias("shares")

    overall = by_detail.agg(total_counts).select(
        smooth_counts(F.lit([1 / len(labels)] * len(labels)))
    )
    by_status = (
        by_detail.groupBy("_status")
        .agg(total_counts)
        .select("_status", smooth_counts(F.lit(overall.first().shares)))
    )
    distributions = (
        overall.select(F.lit(None).cast("string").alias("context"), "shares")
        .union(by_status)
        .union(
            by_detail.join(by_status, "_status").select(
                "_detail", smooth_counts(F.col("shares"))
            )
        )
    )
    max_prob = F.array_max("shares")
    predicted_type = F.element_at(
        F.lit(labels), F.array_position("shares", max_prob).cast("int")
    )
    return distributions.select(
        "context", predicted_type.alias("predicted_type"), max_prob.alias("confidence")
    )


def predict(
    events: DataFrame, model: DataFrame, columns: Sequence[str | Column] = ("*",)
) -> DataFrame:
    """Return the selected columns of each event, plus its ``predicted_type`` and ``confidence``."""
    predictions = model.select(
        "context", F.struct("predicted_type", "confidence").alias("answer")
    )
    default_prediction = (
        predictions.filter(F.col("context").isNull()).select("answer").scalar()
    )
    return (
        events.select(*columns, *_context_keys())
        .transform(lookup, predictions.toDF("_detail", "_by_detail"), "_detail")
        .transform(lookup, predictions.toDF("_status", "_by_status"), "_status")
        .withColumn(
            "_answer", F.coalesce("_by_detail", "_by_status", default_prediction)
        )
        .select(*events.select(*columns).columns, "_answer.*")
    )


def accuracy_by_type(predictions: DataFrame) -> DataFrame:
    """Compute prediction accuracy for each true event type."""
    is_correct = F.col("predicted_type") == F.col("event_type")
    return (
        predictions.filter(F.col("event_type").isNotNull())
        .groupBy("event_type")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg(is_correct.cast("double")).alias("accuracy"),
        )
    )


def _context_keys() -> tuple[Column, Column]:
    """Build the status-level and detail-level join keys, serialized as JSON to make the joins null-safe."""
    status = order_field("status")
    details = (
        F.try_element_at(order_field("payments.status"), F.lit(-1)).alias(
            "last_payment"
        ),
        (F.array_size(order_field("shipments.status")) > 0).alias("has_shipments"),
        (F.array_size(order_field("products.quantity")) == 1).alias("has_one_line"),
    )
    json_options = {"ignoreNullFields": "false"}
    return (
        F.to_json(F.struct(status), json_options).alias("_status"),
        F.to_json(F.struct(status, *details), json_options).alias("_detail"),
    )
