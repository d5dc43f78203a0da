"""Expected unit price model for detecting outlier line items, such as prices sent in cents instead of whole units.

The expected price is the product's median price, falling back to the category median and then the overall median.
The median is used because it is robust to the outliers being detected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventgate.functions.values import is_finite
from eventgate.operators.groups import select_median_rows
from eventgate.operators.joins import lookup
from eventgate.operators.validation import DEFAULT_RULES, Rules, filter_valid_rows
from eventgate.retail import order_field

MODEL_TABLE = "price_model"

# Log-scale buckets are about 0.1% wide, which bounds the size of each group's histogram.
_STEPS_PER_LOG_UNIT = 1000
# Fallback price for a model trained on no line items.
_DEFAULT_PRICE = 1.0


def priced_line_items(events_df: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Explode valid events into line items, numbered by array position, and keep those with a finite positive price."""
    fields = (
        order_field(f"products.{name}").alias(name)
        for name in ("product_id", "category", "unit_price")
    )
    return (
        filter_valid_rows(events_df, rules)
        .select(
            "event_id", F.posexplode(F.arrays_zip(*fields)).alias("position", "line")
        )
        .select("event_id", (F.col("position") + 1).alias("line_no"), "line.*")
        .filter(is_finite(F.col("unit_price")) & (F.col("unit_price") > 0))
    )


def fit(line_items_df: DataFrame) -> DataFrame:
    """Compute the ``expected_price`` of each ``key`` at the ``product_id``, ``category`` and ``overall`` levels."""
    price_bucket = F.floor(F.log("unit_price") * _STEPS_PER_LOG_UNIT).alias("step")
    histogram_df = (
        line_items_df.groupBy("product_id", "category", price_bucket)
        .agg(F.count("*").alias("count"), F.min("unit_price").alias("price"))
        .withColumn("overall", F.lit(""))
        .unpivot(
            ["step", "count", "price"],
            ["product_id", "category", "overall"],
            "level",
            "key",
        )
        .filter(F.col("key").isNotNull())
        .groupBy("level", "key", "step")
        .agg(F.sum("count").alias("count"), F.min("price").alias("expected_price"))
    )
    return select_median_rows(histogram_df, ["level", "key"], "step").select(
        "level", "key", "expected_price"
    )


def score(
    line_items_df: DataFrame, model_df: DataFrame, factor: float = 10.0
) -> DataFrame:
    """Add each line item's expected price and flag prices above ``expected * factor`` or below ``expected / factor``."""

    def get_level_prices(level: str) -> DataFrame:
        return (
            model_df.filter(F.col("level") == level)
            .select("key", "expected_price")
            .toDF(level, f"by_{level}")
        )

    overall_price = get_level_prices("overall").select("by_overall").scalar()
    price = F.col("unit_price")
    expected = F.col("expected_price")
    most_specific_price = F.coalesce(
        "by_product_id", "by_category", overall_price, F.lit(_DEFAULT_PRICE)
    )
    is_outlier = (price > expected * factor) | (price < expected / factor)
    return (
        line_items_df.transform(lookup, get_level_prices("product_id"), "product_id")
        .transform(lookup, get_level_prices("category"), "category")
        .withColumn("expected_price", most_specific_price)
        .select(*line_items_df.columns, expected, is_outlier.alias("is_outlier"))
    )
