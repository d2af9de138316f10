"""A small synthetic test dataset with a high density of edge cases.

Timestamps fall on a coarse grid around report start and end dates, with microsecond offsets, so
ties and exact boundary values are common. Every field is sometimes null, empty or misspelled, and
a third of all rows belong to one user. All malformed text here is intentional.
"""

from __future__ import annotations

import base64
import json
import math
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

TIMESTAMP = pa.timestamp("us", "UTC")
STRING = pa.string()

EVENT_SCHEMA = pa.schema(
    {
        "event_id": STRING,
        "user_id": STRING,
        "session_id": STRING,
        "timestamp": TIMESTAMP,
        "event_type": STRING,
        "product_id": STRING,
        "category": STRING,
        "price": pa.float64(),
        "device_type": STRING,
        "location": pa.struct(
            {"country": STRING, "city": STRING, "ip_address": STRING}
        ),
        "ad_campaign_id": STRING,
        "revenue": pa.float64(),
    }
)
RULE_SCHEMA = pa.schema(
    {
        "rule_id": pa.int64(),
        "suite_name": STRING,
        "rule_kind": STRING,
        "column_name": STRING,
        "value_set": pa.list_(STRING),
        "min_value": STRING,
        "max_value": STRING,
    }
)

_DAYS = (
    "1969-12-31 2023-12-31 2024-01-01 2024-01-08 2024-01-22 2024-02-01 2024-02-02 2024-02-18 "
    "2024-02-19 2024-02-24 2024-02-25 2024-02-26 2024-02-28 2024-02-29 2024-03-01 2024-03-02 "
    "2024-03-03 2024-03-04 2025-02-04"
).split()
_EVENT_GAPS = [
    timedelta(seconds=s) for s in (0, 0, 1e-6, 1, 5, 60, 600, 1800, 1800.000001, 3600)
]
_WEIGHTED_EVENT_TYPES = ["page_view"] * 3 + [
    "search",
    "add_to_cart",
    "purchase",
    "ad_click",
] * 2
_MALFORMED_BODIES = [
    "",
    "null",
    "17",
    "plain text",
    '[{"event_id": "x"}]',
    '{"a": 1} {"a": 2}',
    "{}",
]
_MALFORMED_TIMESTAMPS = [
    None,
    "",
    "soon",
    "2024-02-30T10:00:00",
    "2024-03-01",
    "03/01/2024",
    1709251200,
]
_EXTRA_FIELDS = [
    {"depth": 3},
    {"depth": 0.5},
    {"flag": True},
    {"flag": "yes"},
    {"trials": [{"name": "a"}]},
    {"Category": "upper"},
    {"hour": 5},
    {"page": {"frame": {"width": 3}, "empty": {}, "none": None}},
    {"location.city": "dotted"},
    {"odd `name`, 'quoted'": "x"},
]
_RULES = [
    ("passing", "between", "price", None, "-1e6", None),
    ("passing", "between", "timestamp", None, "1969-01-01", "2030-01-01T00:00:00"),
    ("failing", "not_null", "revenue", None, None, None),
    ("failing", "not_null", "location", None, None, None),
    ("failing", "not_null", "location.city", None, None, None),
    ("failing", "in_set", "category", ["Toys", None], None, None),
    ("failing", "in_set", "location.country", [], None, None),
    ("failing", "between", "revenue", None, "0", "250"),
    ("failing", "between", "timestamp", None, None, "2024-03-03"),
    ("broken", "between", "price", None, "-1e6", "1e6"),
    ("broken", "not_null", "Price", None, None, None),
    ("broken", "unique", "event_id", None, None, None),
    ("broken", "in_set", "price", ["10"], None, None),
    ("broken", "in_set", "category", None, None, None),
    ("broken", "between", "category", None, "a", "z"),
    ("broken", "between", "price", None, "cheap", "9"),
    ("broken", "between", "price", None, None, None),
    ("broken", "between", "timestamp", None, "2024-02-30", None),
]


class _DatasetGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.ids = iter(range(10**9))

    def mostly(self, default: Any, *edge_cases: Any) -> Any:
        return (
            self.random.choice([None, *edge_cases])
            if self.random.random() < 0.08
            else default
        )

    def event(
        self, user: int, session: int, instant: datetime, event_type: str
    ) -> dict:
        choice, mostly = self.random.choice, self.mostly
        revenue = choice([0.1, 0.2, 100.0, 250.0]) if event_type == "purchase" else 0.0
        location = {
            "country": mostly(choice(["XA", "XB"]), ""),
            "city": mostly(choice(["Zürich", "Zürich"]), 'a "long"\n' * 300),
            "ip_address": mostly(
                choice([f"10.0.0.{user // 3}", "10.9.9.9"]), "", f"s{session}"
            ),
        }
        return {
            "event_id": mostly(f"e{next(self.ids)}", "", "e1", "e2"),
            "user_id": mostly(f"u{user}", "", "U1", "～", "\U0001f600"),
            "session_id": mostly(f"s{session}", "", "stuck"),
            "timestamp": mostly(instant, instant + timedelta(hours=168), instant),
            "event_type": mostly(
                event_type, "", "Purchase", " search ", "wishlist", "search\t"
            ),
            "product_id": mostly(
                f"p{choice([1, 1, session % 9, user % 14])}", "", "\U0001f600"
            ),
            "category": mostly(choice(["Toys", "Décor"]), "", "toys", "Décor"),
            "price": mostly(
                choice([9.99, 9.99, 20.0]), 0.0, -0.0, -1.0, 1e4, 10000.01, math.nan
            ),
            "device_type": mostly(
                choice(["mobile", "desktop", "tablet"]), "", "tv", "MOBILE "
            ),
            "location": mostly(location),
            "ad_campaign_id": mostly(
                choice(["c1", "c1", "c10", "c2", None]), "", "start"
            ),
            "revenue": None if user % 7 == 3 else mostly(revenue, -0.3, 0.01),
        }

    def events(self, num_sessions: int) -> list[dict]:
        choice, rows = self.random.choice, []
        for _ in range(num_sessions):
            user = choice([0, choice(range(60)), choice(range(60))])
            session = next(self.ids)
            event_time = datetime.fromisoformat(choice(_DAYS)).replace(tzinfo=UTC)
            event_time += timedelta(hours=choice([0, 5, 18, 23.5]))
            is_burst = self.random.random() < 0.04
            for _ in range(24 if is_burst else self.random.randint(1, 16)):
                rows.append(
                    self.event(
                        user,
                        session,
                        event_time,
                        "ad_click" if is_burst else choice(_WEIGHTED_EVENT_TYPES),
                    )
                )
                event_time += (
                    timedelta(seconds=choice([0, 6]))
                    if is_burst
                    else choice(_EVENT_GAPS)
                )
        rows += self.random.choices(rows, k=len(rows) // 15)
        return self.random.sample(rows, len(rows))

    def incoming(self, stored_events: list[dict]) -> list[dict]:
        choice = self.random.choice
        rows = self.events(25) + self.random.sample(stored_events, 40)
        for row in self.random.choices(stored_events[:60], k=120):
            field = choice(
                ["timestamp", "event_type", "category", "revenue", "location"]
            )
            rows.append({**row, field: choice(stored_events)[field]})
        start = datetime(2024, 3, 4, tzinfo=UTC)
        return [
            {**r, "received_at": start + timedelta(hours=choice([0, 23, 24]))}
            for r in rows
        ]

    def as_json(self, row: dict) -> dict:
        choice = self.random.choice
        document = {
            k: v for k, v in row.items() if v == v and (v is not None or choice([0, 1]))
        }
        if row["timestamp"]:
            tz = choice(
                [
                    UTC,
                    UTC,
                    timezone(timedelta(hours=5.5)),
                    timezone(timedelta(hours=-8)),
                ]
            )
            iso_timestamp = row["timestamp"].astimezone(tz).isoformat()
            iso_timestamp = iso_timestamp.replace("+00:00", choice(["", "Z", "+00:00"]))
            document["timestamp"] = self.mostly(iso_timestamp, *_MALFORMED_TIMESTAMPS)
        document["price"] = self.mostly(
            document.get("price"), "9.99", "NaN", True, [1], 12
        )
        document["event_id"] = self.mostly(document.get("event_id"), 17, False)
        return {**document, **(self.mostly({}, *_EXTRA_FIELDS) or {})}

    def text(self, value: Any) -> str:
        indent = self.random.choice([None, None, 2])
        ascii_only = self.random.choice([True, False])
        text = json.dumps(value, indent=indent, ensure_ascii=ascii_only)
        return self.mostly(text, text[:-9], f"\r\n {text}\n", *_MALFORMED_BODIES) or ""

    def bodies(self, num_sessions: int) -> list[tuple[dict, str]]:
        return [
            (row, self.text(self.as_json(row))) for row in self.events(num_sessions)
        ]

    def lake(self) -> list[dict]:
        start = datetime(2024, 2, 26, tzinfo=UTC)
        rows = []
        for index, (row, body) in enumerate(self.bodies(50)):
            partition_path = (
                f"{row['timestamp'] or start:year=%Y/month=%m/day=%d/hour=%H}"
            )
            modified_at = start + timedelta(
                hours=self.random.choice([0, 23, 24, 72, 96, 120])
            )
            key = f"{partition_path if index % 50 else 'stray'}/{index}.json"
            rows.append({"object_key": key, "modified_at": modified_at, "body": body})
        return rows

    def records(self) -> list[dict]:
        start, rows = datetime(2024, 3, 1, tzinfo=UTC), []
        for index, (row, body) in enumerate(self.bodies(40)):
            data = base64.b64encode(body.encode()).decode()
            rows.append(
                {
                    "sequence_number": f"{index:056d}",
                    "shard_id": f"shard-00{index % 2}",
                    "partition_key": row["user_id"] or "anonymous",
                    "arrived_at": start
                    + timedelta(minutes=30 * self.random.randrange(8)),
                    "data": self.mostly(
                        data, "%%" + data[2:], "//79", "e30", data, data
                    )
                    or "",
                }
            )
        rows += self.random.choices(rows, k=40)
        return self.random.sample(rows, len(rows))

    def exports(self) -> list[dict]:
        bodies = [
            self.text([self.as_json(row) for row in self.events(1)[:3]])
            for _ in range(60)
        ]
        bodies += [
            "[]",
            " [ ]\n",
            "[{}]",
            "[1]",
            "[{}, null]",
            "[[{}]]",
            "{}",
            "[{}] []",
        ]
        return [
            {"file_name": f"exports/{n}.json", "body": body}
            for n, body in enumerate(bodies)
        ]


def write_edge_case_dataset(output_dir: Path, seed: int = 1) -> None:
    """Generate the edge-case dataset and write each table as a Parquet file."""
    generator = _DatasetGenerator(seed)
    stored_events = generator.events(260)
    baseline = pa.Table.from_pylist(generator.events(30), EVENT_SCHEMA)
    rules = [dict(zip(RULE_SCHEMA.names, (n, *rule))) for n, rule in enumerate(_RULES)]
    tables = {
        "store_events": pa.Table.from_pylist(stored_events, EVENT_SCHEMA),
        "incoming_events": pa.Table.from_pylist(
            generator.incoming(stored_events),
            EVENT_SCHEMA.append(pa.field("received_at", TIMESTAMP)),
        ),
        "baseline_events": baseline.drop_columns(["device_type", "location"]),
        "lake_objects": pa.Table.from_pylist(generator.lake()),
        "stream_records": pa.Table.from_pylist(generator.records()),
        "batch_files": pa.Table.from_pylist(generator.exports()),
        "quality_rules": pa.Table.from_pylist(rules, RULE_SCHEMA),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
