"""Generators for edge-case datasets. All values, including malformed strings and contact details, are synthetic.

Every field has low cardinality, so ties, duplicates and shared keys are common. Any value may be null or empty.
"""

from __future__ import annotations

import csv
import io
import json
import math
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_STRINGS = [
    "",
    " ",
    "a",
    "A",
    "null",
    'say "hi"\\',
    "two\nlines, too",
    "é",
    "Ａ",
    "\U0001f600",
    "${env:HOME}",
]
EDGE_CASE_NUMBERS = [
    0.0,
    -0.0,
    1.0,
    2.5,
    10.0,
    -7.25,
    1e12,
    math.nan,
    math.inf,
    -math.inf,
]

_DATES = [
    "2025-03-08",
    "2025-03-09",
    "2025-03-10",
    "2025-03-11",
    "2025-03-12",
    "2025-03-31",
    "2025-04-01",
]
_TIMES_OF_DAY = ["00:00:00", "00:00:01", "02:00:00", "02:30:00", "07:00:00", "23:59:59"]
_EDGE_CASE_TIMESTAMPS = [
    *(
        "",
        "unknown",
        "0000-00-00T00:00:00Z",
        "2025-02-30T10:00:00Z",
        "2025-03-01T24:00:00Z",
        "2025-03-01T23:59:60Z",
    ),
    *(
        "2025-03-01T09:30:00Z\n",
        " 2025-03-01T09:30:00Z ",
        "\t2025-03-01T09:30:00Z",
        "2025-03-01T09:30:00.5Z",
    ),
    *(
        "2025-03-09 02:30:00",
        "2025-03-09T02:30:00+02:00",
        "2025-03-01T23:30:00-18:00",
        "2025-03-01T09:30:00+18:01",
    ),
    *(
        "2025-03-01T09:30:00+02:60",
        "2025-3-1T9:30:00Z",
        "2025-03-01t09:30:00z",
        "1741487400123",
        "174148740012",
    ),
    *(
        "1969-12-31T23:59:59Z",
        "1500-02-28T01:00:00Z",
        "2024-02-29T00:00:00Z",
        "2025-11-02T01:30:00-04:00",
    ),
]
_KNOWN_TYPES = [
    "order",
    "purchase",
    "purchase",
    "refund",
    "product",
    "shipment",
    "shipment",
    "return",
]
EDGE_CASE_EVENT_TYPES = [
    "ORDER",
    " order",
    "\torder",
    "",
    "null",
    "exchange",
    "it's ${x}\\",
    "返品",
    "a" * 65,
]
_EDGE_CASE_RESCUED_DATA = [
    "",
    "{}",
    "[]",
    '{"a":',
    '{"a[1]":1,"a[22]":null,"A":{"b":1}}',
    '{"a":1}x',
]
_STRINGS_BY_FIELD = {
    "event_id": ["", "E1", "e1 ", *(f"e{i}" for i in range(250))],
    "event_type": _KNOWN_TYPES * 5 + EDGE_CASE_EVENT_TYPES,
    "event_timestamp": [f"{day}T{time}Z" for day in _DATES for time in _TIMES_OF_DAY]
    * 2
    + _EDGE_CASE_TIMESTAMPS,
    "source": ["web", "web", "web", "WEB", "app", "pos", ""],
    "order_id": ["UNKNOWN"] * 10 + ["", *(f"o{i}" for i in range(30))],
    "customer_id": ["guest"] * 100 + ["", *(f"c{i}" for i in range(200))],
    "email": ["", " ", "none@shop.invalid", " X@SHOP.INVALID"] * 150
    + [
        template.format(i)
        for i in range(150)
        for template in ("m{}@example.org", " M{}@Example.org ")
    ],
    "phone": ["", "  "] * 600 + ["m1@example.org", *(f"+999 {i}" for i in range(300))],
    "loyalty_tier": ["basic", "basic", "gold", "Gold", ""],
    "status": ["captured", "captured", "captured", "Captured", "paid", ""],
    "currency": ["EUR", "EUR", "EUR", "eur", "USD"],
    "product_id": ["", "p1", "p2", "p3", "P1", "p4"],
    "quantity": [
        "2",
        "2",
        "-3",
        "007",
        "1234567890",
        "+2",
        " 2",
        "2\n",
        "1.5",
        "three",
        "",
        "٢",
    ],
    "grand_total": ["12.50", "12.50", "-3", "12,50", "12.", ".5", "1e3", "NaN", ""],
}
_LANDING_TIMES = [
    start + timedelta(hours=hours)
    for start in (
        datetime(2025, 3, 9, 2),
        datetime(2025, 3, 16),
        datetime(2025, 3, 31),
        datetime(2025, 4, 7, 12),
    )
    for hours in (0, 2, 2.0001, 12, 24, 36.0001, 50)
]
_JSON_LITERALS = [
    *(
        "null",
        "true",
        '"2"',
        "2",
        "2.0",
        "1.5",
        "1e2",
        "-0",
        "[]",
        "{}",
        "[null]",
        '{"x":null}',
        '[1,"a"]',
        '""',
    ),
    *("9223372036854775807", "9223372036854775808", "1" * 45, '"\\u0041\\n"'),
]
MALFORMED_JSON = [
    *(
        "",
        " \t\r\n",
        "null",
        "17",
        "[]",
        '"text"',
        "plain words",
        "{",
        '{"event_id":"a"} x',
        '{"event_id":"a"}{}',
    ),
    *(
        '{"event_id":"a"},{}',
        '{"event_id":"a"}]',
        "{'event_id':'a'}",
        '{"event_id":"a",}',
        '{"event_id":"a\tb"}',
    ),
    *(
        '{"version":NaN}',
        '{"version":01}',
        '{"payload":{"order":{"products":[{},]}}}',
        '{"event_id":"\\x"}',
    ),
]
EDGE_CASE_JSON = [
    *(
        "{}",
        ' { "event_id" : "a" }\n',
        '{"event_id":1,"event_id":"b"}',
        '{"event_id":"b","event_id":null}',
    ),
    *(
        '{"\\u0065vent_id":"a"}',
        '{"Event_Id":"a","event_id":"b"}',
        '{"new":null}',
        '{"":1}',
        '{"_rescued_data":""}',
    ),
    *(
        '{"_rescued_data":{"a":1}}',
        '{"_rescued_data":"x","new":1}',
        '{"payload.order":1,"payload":{"order":2}}',
    ),
    '{"payload":{"order":{"order_id":"a"}},"payload":{"order":{"notes":"b"}}}',
]


def write_datasets(reference_dir: Path, output_dir: Path, n_events: int = 900) -> str:
    """Write edge-case datasets with the same schemas as those in ``reference_dir``, and return the output path."""
    rng = random.Random(7)

    def write_dataset(name: str, rows: list[dict]) -> None:
        pq.write_table(
            pa.Table.from_pylist(rows, schemas[name]), output_dir / f"{name}.parquet"
        )

    schemas = {
        path.stem: pq.ParquetDataset(path).schema
        for path in reference_dir.glob("*.parquet")
    }
    events = _generate_rows(rng, schemas["retail_events"], n_events)
    write_dataset("retail_events", events)
    for name in (
        "feed_legacy",
        "feed_extended",
        "feed_retyped",
        "feed_renamed",
        "taxi_trips",
    ):
        write_dataset(name, _generate_rows(rng, schemas[name], n_events // 4))

    lines = [_to_fuzzed_json(rng, row) for row in events[: n_events // 3]] + (
        MALFORMED_JSON + EDGE_CASE_JSON if events else []
    )
    landed_at = _LANDING_TIMES[0]
    write_dataset(
        "feed_json_lines",
        [
            dict(line_id=i, json_text=text, landed_at=landed_at)
            for i, text in enumerate(lines)
        ],
    )
    files = [_generate_export_file(rng) for _ in range(n_events // 6)]
    write_dataset(
        "export_files",
        [
            dict(file_id=i, file_name=name, file_text=text)
            for i, (name, text) in enumerate(files)
        ],
    )
    return str(output_dir)


def _generate_rows(rng: random.Random, schema: pa.Schema, n_rows: int) -> list[dict]:
    rows = [
        _value(rng, "", pa.struct(schema), rng.choice([0.03, 0.1, 0.5]), depth=0)
        for _ in range(n_rows)
    ]
    rows += [dict(row) for row in rng.sample(rows, n_rows // 10)]
    for row in rows:
        row.update(landed_at=rng.choice(_LANDING_TIMES), _rescued_data=None)
        if rng.random() < 0.08:
            row["_rescued_data"] = rng.choice(_EDGE_CASE_RESCUED_DATA)
    return rows + rng.sample(rows, n_rows // 20)


def _value(
    rng: random.Random, name: str, data_type: pa.DataType, null_rate: float, depth: int
) -> object:
    if depth and rng.random() < (null_rate if depth > 2 else 0.04):
        return None
    if pa.types.is_struct(data_type):
        return {
            field.name: _value(rng, field.name, field.type, null_rate, depth + 1)
            for field in data_type
        }
    if pa.types.is_list(data_type):
        return [
            _value(rng, name, data_type.value_type, null_rate, depth + 1)
            for _ in range(rng.randrange(4))
        ]
    if pa.types.is_integer(data_type):
        return rng.choice([1, 1, 2, 3, 0, -1, 2 ** (data_type.bit_width // 2)])
    if pa.types.is_floating(data_type):
        return rng.choice(EDGE_CASE_NUMBERS + [0.0] * 5 + [2.5] * 5)
    if pa.types.is_boolean(data_type):
        return rng.random() < 0.5
    return rng.choice(
        _LANDING_TIMES
        if pa.types.is_timestamp(data_type)
        else _STRINGS_BY_FIELD.get(name, EDGE_CASE_STRINGS)
    )


def _to_fuzzed_json(rng: random.Random, value: object, odd_share: float = 0.006) -> str:
    """Serialize a value to JSON, randomly substituting values of other types and changing the case of keys."""
    if rng.random() < odd_share:
        return rng.choice(_JSON_LITERALS)
    if isinstance(value, dict):
        keys = [key for key in value if key != "landed_at" and rng.random() > 0.05]
        fields = {
            key.title() if rng.random() < odd_share / 3 else key: value[key]
            for key in keys
        }
        return (
            "{"
            + ", ".join(
                f'"{key}":{_to_fuzzed_json(rng, item, odd_share)}'
                for key, item in fields.items()
            )
            + "}"
        )
    if isinstance(value, list):
        return (
            "["
            + ",\n".join(_to_fuzzed_json(rng, element, odd_share) for element in value)
            + "]"
        )
    is_non_finite = isinstance(value, float) and not math.isfinite(value)
    return json.dumps(7 if is_non_finite else value, ensure_ascii=rng.random() < 0.5)


def _generate_export_file(rng: random.Random) -> tuple[str, str]:
    suffix = rng.choice(
        [".json", ".JSON", ".csv", ".Csv", ".json", ".csv", ".json.tmp", ".txt"]
    )
    string_cols = ["order_id", "store_id", "status", "notes"]
    if "json" in suffix.lower():
        typed_fields = {
            "line_count": 3,
            "gift": True,
            "totals": {"grand_total": rng.choice([5, 2.5])},
            "file_id": "x",
        }
        records = [
            {
                **{name: rng.choice(EDGE_CASE_STRINGS) for name in string_cols},
                **typed_fields,
            }
            for _ in range(rng.randrange(4))
        ]
        text = _to_fuzzed_json(rng, records, odd_share=0.08)
        return f"orders{suffix}", rng.choice([text] * 8 + [text[:-1], f"{text} []"])

    output = io.StringIO()
    writer = csv.writer(
        output,
        lineterminator=rng.choice(["\n", "\r\n"]),
        quoting=rng.choice([0, csv.QUOTE_ALL]),
    )
    writer.writerows(
        [[]] * rng.randrange(2)
        + [rng.choices([*string_cols, "grand_total", "Status", "other"], k=5)]
    )
    values = [*EDGE_CASE_STRINGS, "a\r\nb", '"', "NULL"]
    writer.writerows(
        rng.choices(values, k=rng.randrange(8)) for _ in range(rng.randrange(6))
    )
    return f"orders{suffix}", rng.choice(
        [output.getvalue(), output.getvalue().rstrip("\r\n")]
    )
