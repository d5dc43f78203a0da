"""Shared SQL fragments for the DuckDB reference queries.

Each feed's schema drift is hard-coded so that the reference queries share no logic with the code under test.
"""

from __future__ import annotations

KNOWN_TYPES_SQL = "'order', 'purchase', 'refund', 'product', 'shipment', 'return'"
IS_HISTORY = "landed_at < TIMESTAMP '2025-04-01'"
HAS_ENVELOPE = (
    "event_id IS NOT NULL AND event_type IS NOT NULL AND event_timestamp IS NOT NULL"
)
IS_GOOD = f"({HAS_ENVELOPE} AND payload.order IS NOT NULL AND _rescued_data IS NULL)"
DRIFT_REASON_SQL = "'schema drift detected (rescued data present)'"

DATE_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
TIME_PATTERN = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
EVENT_TIME = f"""CASE WHEN regexp_full_match(event_timestamp, '{DATE_PATTERN}T{TIME_PATTERN}Z')
    AND event_timestamp >= '0001' THEN TRY_CAST(event_timestamp[:19] AS TIMESTAMP) END"""

# Valid events, with ``payload.order`` aliased as ``o``.
GOOD_EVENTS = f"(SELECT *, payload.order AS o, {EVENT_TIME} AS event_time FROM retail_events WHERE {IS_GOOD})"

TABLE_NAMES = f"""(SELECT unnest(['bronze_raw_events', 'silver_good_records', 'silver_bad_records']
    || ['silver_event_' || known FOR known IN [{KNOWN_TYPES_SQL}]]) AS table_name)"""

# Per feed, the [path, text] pair of every value that does not match the contract, including nulls.
_MISMATCHES_BY_FEED = {
    "feed_extended": """list_concat(
        [['campaign', campaign], ['payload.order.gift', o.gift::VARCHAR],
         ['payload.order.customer.rewards', CASE WHEN o.customer.rewards IS NOT NULL THEN '{' || concat_ws(',',
            '"points":' || o.customer.rewards.points, '"scheme":' || to_json(o.customer.rewards.scheme)) || '}' END]],
        flatten([[[printf('payload.order.shipments[%d].packages[%d].fragile', i - 1, j - 1), p.fragile::VARCHAR]
            FOR p, j IN s.packages] FOR s, i IN o.shipments]))""",
    "feed_retyped": """list_concat(
        [['payload.order.store_id', o.store_id::VARCHAR], ['payload.order.totals.grand_total', o.totals.grand_total],
         ['payload.order.metadata.device_info', o.metadata.device_info]],
        [[printf('payload.order.products[%d].quantity', i - 1), p.quantity] FOR p, i IN o.products],
        [[printf('payload.order.products[%d].attributes.tags', i - 1), p.attributes.tags] FOR p, i IN o.products])""",
    "feed_renamed": """list_concat(
        [['origin', origin], ['payload.order.customer.contact_mail', o.customer.contact_mail]],
        [[printf('payload.order.promotions[%d].Promo_Code', i - 1), p.Promo_Code] FOR p, i IN o.promotions])""",
}
# Contract fields used by the queries and, per feed, those that are missing or have a different type.
_FIELD_EXPRS = {
    "source": "source",
    "version": "version",
    "incoming": "_rescued_data",
    "store_id": "o.store_id",
    "email": "o.customer.email",
    "grand_total": "o.totals.grand_total",
}
_NULL_FIELDS_BY_FEED = {
    "retail_events": (),
    "feed_legacy": ("incoming", "version"),
    "feed_extended": ("incoming",),
    "feed_retyped": ("incoming", "store_id", "grand_total"),
    "feed_renamed": ("incoming", "source", "email"),
}


def null_reason_sql(*required_fields: str, rescue_column: str = "_rescued_data") -> str:
    """Build the rejection reason expression for the given required fields."""
    null_checks = " ".join(
        f"WHEN {name} IS NULL THEN '{name} is null'"
        for name in reversed(required_fields)
    )
    return f"CASE WHEN {rescue_column} IS NOT NULL THEN {DRIFT_REASON_SQL} {null_checks} END"


def reason(rescue_column: str = "_rescued_data") -> str:
    """Build the rejection reason expression for the default rules."""
    return null_reason_sql(
        "event_id",
        "event_type",
        "event_timestamp",
        "payload.order",
        rescue_column=rescue_column,
    )


def ingested_rows_sql(*feeds: str) -> str:
    """Build a subquery of flattened feed rows with their contract mismatches (``misfits``) and validation result."""
    return "(" + " UNION ALL ".join(map(_ingested_feed_sql, feeds)) + ")"


def stored_rows_sql(events_sql: str, is_valid_sql: str = "is_good") -> str:
    """Build a subquery that repeats each row of ``events_sql`` once per table it is written to."""
    return f"""(SELECT *, unnest(['bronze_raw_events'] || CASE
        WHEN NOT ({is_valid_sql}) THEN ['silver_bad_records']
        WHEN event_type IN ({KNOWN_TYPES_SQL}) THEN ['silver_good_records', 'silver_event_' || event_type]
        ELSE ['silver_good_records'] END) AS table_name FROM {events_sql})"""


def _ingested_feed_sql(feed: str) -> str:
    null_exprs = {
        name: "NULL::DOUBLE" if name == "grand_total" else "NULL::VARCHAR"
        for name in _NULL_FIELDS_BY_FEED[feed]
    }
    fields = _FIELD_EXPRS | null_exprs
    return f"""SELECT '{feed}' AS feed, landed_at, event_id, event_timestamp, event_type, o.order_id,
        {", ".join(f"{value} AS {name}" for name, value in fields.items())},
        o IS NOT NULL AS has_order, len(o.products) AS n_lines,
        o.products[1].attributes.warranty_months::BIGINT AS warranty_months,
        [misfit FOR misfit IN {_MISMATCHES_BY_FEED.get(feed, "[]::VARCHAR[][]")} IF misfit[2] IS NOT NULL] AS misfits,
        incoming IS NOT NULL OR len(misfits) > 0 AS rescued,
        {reason(rescue_column="NULL")} AS missing,
        missing IS NULL AND NOT rescued AS is_good
        FROM (SELECT *, payload.order AS o FROM {feed})"""
