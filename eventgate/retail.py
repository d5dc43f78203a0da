"""Schema contract, event types and data quality expectations for retail order events."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from eventgate.functions.sql import identifier
from eventgate.functions.times import parse_timestamp_strict
from eventgate.operators.validation import DEFAULT_RULES, Rules, filter_valid_rows

# Event types that are routed to a dedicated table.
EVENT_TYPES = ("order", "purchase", "refund", "product", "shipment", "return")

# Data quality expectations for the envelope of every stored event.
ENVELOPE_EXPECTATIONS = {
    "valid_event_id": "event_id IS NOT NULL",
    "valid_event_type": "event_type IS NOT NULL",
    "valid_event_timestamp": "event_timestamp IS NOT NULL",
    "valid_payload": "payload IS NOT NULL",
    "no_schema_drift": "_rescued_data IS NULL",
}

# Data quality expectations for the order payload. Null, NaN and infinite values fail.
PAYLOAD_EXPECTATIONS = {
    "has_products": "array_size(payload.order.products.quantity) > 0",
    "positive_quantities": "forall(payload.order.products.quantity, quantity -> quantity > 0)",
    "payment_currency_matches": "forall(payload.order.payments.currency, paid_in -> paid_in = payload.order.currency)",
    "totals_add_up": """
        abs(payload.order.totals.subtotal - payload.order.totals.discount_total + payload.order.totals.tax_total
            + payload.order.totals.shipping_cost - payload.order.totals.grand_total) <= 0.005""",
}

# Low-cardinality fields whose distribution should change only slowly.
CATEGORICAL_PATHS = (
    "event_type",
    "version",
    "payload.order.channel",
    "payload.order.currency",
    "payload.order.status",
    "payload.order.customer.loyalty_tier",
    "payload.order.payments[].method",
    "payload.order.products[].category",
    "payload.order.shipments[].carrier",
)

# Numeric fields that should stay within their usual range.
NUMERIC_PATHS = (
    "payload.order.totals.grand_total",
    "payload.order.totals.shipping_cost",
    "payload.order.products[].quantity",
    "payload.order.products[].unit_price",
    "payload.order.shipments[].packages[].weight_kg",
)

# (key, dependent field) pairs: each key value should map to a single field value.
FUNCTIONAL_DEPENDENCIES = (
    ("payload.order.order_id", "payload.order.customer.customer_id"),
    ("payload.order.order_id", "payload.order.currency"),
    ("payload.order.customer.customer_id", "payload.order.customer.email"),
    ("payload.order.products[].product_id", "payload.order.products[].sku"),
    ("payload.order.products[].product_id", "payload.order.products[].category"),
    ("payload.order.shipments[].shipment_id", "payload.order.shipments[].carrier"),
)

# Dimensions for segmenting events, as a mapping from name to SQL expression.
DELIVERY_ATTRIBUTES = {
    "source": "source",
    "version": "version",
    "landing_day": "CAST(landed_at AS date)",
}

# Keys whose cardinality grows with business volume, as a mapping from name to field path.
HIGH_CARDINALITY_KEYS = {
    "event_id": "event_id",
    "order_id": "payload.order.order_id",
    "customer_id": "payload.order.customer.customer_id",
}


def _record(**fields: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


_TEXT = StringType()
_FLAG = BooleanType()
_COUNT = LongType()
_NUMBER = DoubleType()

# The schema contract agreed with producers. All fields and array elements are nullable.
_ADDRESS = _record(city=_TEXT, country=_TEXT, state=_TEXT, street=_TEXT, zip_code=_TEXT)
_CUSTOMER = _record(
    addresses=ArrayType(_ADDRESS),
    customer_id=_TEXT,
    email=_TEXT,
    loyalty_tier=_TEXT,
    name=_TEXT,
    phone=_TEXT,
    profile=_record(
        age_group=_TEXT,
        gender=_TEXT,
        preferences=_record(
            newsletter_opted=_FLAG,
            preferred_category=_TEXT,
            preferred_language=_TEXT,
            sms_alerts=_FLAG,
        ),
    ),
    segment=_TEXT,
)
_METADATA = _record(
    created_by=_TEXT,
    device_info=_record(browser=_TEXT, device_type=_TEXT, os=_TEXT),
    ip_address=_TEXT,
    source_system=_TEXT,
)
_PAYMENT = _record(
    amount=_NUMBER,
    card_details=_record(
        card_type=_TEXT, expiry=_TEXT, issuer_bank=_TEXT, last_four=_TEXT
    ),
    currency=_TEXT,
    method=_TEXT,
    payment_id=_TEXT,
    status=_TEXT,
    transaction_ref=_TEXT,
)
_PRODUCT = _record(
    attributes=_record(
        brand=_TEXT,
        color=_TEXT,
        size=_TEXT,
        tags=ArrayType(_TEXT),
        warranty_months=_COUNT,
    ),
    category=_TEXT,
    discount=_NUMBER,
    name=_TEXT,
    product_id=_TEXT,
    quantity=_COUNT,
    sku=_TEXT,
    tax=_NUMBER,
    unit_price=_NUMBER,
)
_PROMOTION = _record(
    applied_to=_TEXT,
    discount_amount=_NUMBER,
    promo_code=_TEXT,
    promo_id=_TEXT,
    promo_type=_TEXT,
)
_PACKAGE = _record(
    dimensions=_record(height_cm=_COUNT, length_cm=_COUNT, width_cm=_COUNT),
    items=ArrayType(_TEXT),
    package_id=_TEXT,
    weight_kg=_NUMBER,
)
_SHIPMENT = _record(
    billing_address=_ADDRESS,
    carrier=_TEXT,
    estimated_delivery=_TEXT,
    packages=ArrayType(_PACKAGE),
    ship_date=_TEXT,
    shipment_id=_TEXT,
    shipping_address=_ADDRESS,
    status=_TEXT,
    tracking_number=_TEXT,
    warehouse=_TEXT,
)
_ORDER = _record(
    channel=_TEXT,
    currency=_TEXT,
    customer=_CUSTOMER,
    metadata=_METADATA,
    notes=_TEXT,
    order_date=_TEXT,
    order_id=_TEXT,
    payments=ArrayType(_PAYMENT),
    products=ArrayType(_PRODUCT),
    promotions=ArrayType(_PROMOTION),
    shipments=ArrayType(_SHIPMENT),
    status=_TEXT,
    store_id=_TEXT,
    totals=_record(
        discount_total=_NUMBER,
        grand_total=_NUMBER,
        shipping_cost=_NUMBER,
        subtotal=_NUMBER,
        tax_total=_NUMBER,
    ),
)
CONTRACT = _record(
    event_id=_TEXT,
    event_timestamp=_TEXT,
    event_type=_TEXT,
    payload=_record(order=_ORDER),
    source=_TEXT,
    version=_TEXT,
    _rescued_data=_TEXT,
)
CONTRACT_DDL = ", ".join(
    f"{field.name} {field.dataType.simpleString()}" for field in CONTRACT
)


def build_envelope_expectations(rescue_column: str) -> dict[str, str]:
    """Return the envelope expectations, using ``rescue_column`` for the schema drift check."""
    return ENVELOPE_EXPECTATIONS | {
        "no_schema_drift": f"{identifier(rescue_column)} IS NULL"
    }


def order_field(path: str) -> Column:
    """Select a field of an event's order, such as ``totals.grand_total``."""
    return F.col(f"payload.order.{path}")


def event_time() -> Column:
    """Parse the event timestamp to UTC, returning null if it does not match the expected format."""
    return parse_timestamp_strict(F.col("event_timestamp"))


def filter_routed_events(
    events: DataFrame, *event_types: str, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return the valid events of the given types, defaulting to all known types."""
    return filter_valid_rows(events, rules).filter(
        F.col("event_type").isin(*(event_types or EVENT_TYPES))
    )


def landing_day() -> Column:
    """Return the date on which an event's source file landed."""
    return F.col("landed_at").cast("date").alias("landing_day")


def landed_between(since: date | None = None, before: date | None = None) -> Column:
    """Return a predicate for ``since <= landed_at < before``. An omitted bound is not applied."""
    start, end = (F.lit(day).cast("timestamp_ntz") for day in (since, before))
    return (start.isNull() | (F.col("landed_at") >= start)) & (
        end.isNull() | (F.col("landed_at") < end)
    )


def landing_time_range() -> tuple[Column, Column]:
    """Return aggregate expressions for the earliest and latest landing time in a group."""
    return F.min("landed_at").alias("first_landed"), F.max("landed_at").alias(
        "last_landed"
    )
