"""A small edge-case snapshot with many ties, nulls, duplicates and timestamps at or near every boundary.

All rows, including the malformed JSON, are synthetic test data.
"""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.support import INF, NAN, at
from tickflow.functions.days import UNDATED
from tickflow.sources.snapshot import TABLE_SCHEMAS

CURRENCY_PAIRS = (
    ["A-ZUQAX"] * 8
    + ["B-ZUQAX", "C-A", "C-B", "D-C", "ZUQAX-D"] * 2
    + ["X-Y", "Y-X", "E-F-ZUQAX", "-ZUQAX"]
)
SYMBOLS = [
    *CURRENCY_PAIRS,
    None,
    "",
    " A-ZUQAX",
    "a-zuqax",
    "Å" * 20,
    "\U0001f4b0-A",
    "Ａ-A",
]
LONG_SYMBOLS = ["L" * 21, "T" * 20 + " "]
PRICES = [
    1.0,
    1.0,
    1.0,
    1.1,
    1.25,
    2.0,
    2.0,
    0.9,
    0.5,
    100.0,
    1e-7,
    0.0,
    -3.0,
    NAN,
    INF,
    -INF,
]
OFFSET_SECONDS = [
    0,
    0,
    0.000001,
    -0.000001,
    300,
    450,
    450.000001,
    600,
    750,
    900,
    900.000001,
    1800,
    3300,
]
DAY_HOURS = [
    (0, 12),
    (0, 23),
    (1, 0),
    (1, 1),
    (1, 23),
    (2, 0),
    (2, 12),
    (5, 22),
    (5, 23),
    (6, 0),
    (6, 1),
    (6, 2),
    (6, 12),
]


def _random_timestamp(rng: random.Random) -> datetime:
    day, hour = rng.choice([*DAY_HOURS, (9, 3), (10, 3)])
    return at(day, hour, second=rng.choice(OFFSET_SECONDS))


def _randomly_nullify(rng: random.Random, value, null_probability: float = 0.06):
    return None if rng.random() < null_probability else value


def _shuffle_with_duplicates(rng: random.Random, rows: list) -> list:
    return rng.sample(
        with_duplicates := rows + rng.choices(rows, k=len(rows) // 8),
        len(with_duplicates),
    )


def _generate_dated_ticks(rng: random.Random, count: int) -> list[tuple]:
    rows = []
    for _ in range(count):
        timestamp = _random_timestamp(rng)
        date_parts = rng.choice(
            [
                (None,) * 3,
                (timestamp.year, timestamp.month, timestamp.day),
                (timestamp.year, None, timestamp.day + 1),
            ]
        )
        rows.append(
            (
                rng.choice(SYMBOLS),
                _randomly_nullify(rng, rng.choice(PRICES)),
                _randomly_nullify(rng, timestamp),
                *date_parts,
            )
        )
    return _shuffle_with_duplicates(rng, rows)


def _generate_fact_rows(rng: random.Random) -> list[tuple]:
    stale_ticks = [
        ("STUCK-A", 7.0 if step != 20 else 8.0, at(5, 22, 10 * step))
        for step in range(27)
    ]
    epoch = datetime(1970, 1, 1, tzinfo=UTC)
    pre_epoch_ticks = [
        ("OLD-A", 2.0 + step, epoch - timedelta(seconds=step * 500.5))
        for step in range(3)
    ]
    return _generate_dated_ticks(rng, 900) + [
        (*tick, None, None, None) for tick in stale_ticks + pre_epoch_ticks
    ]


def _generate_curated_rows(rng: random.Random) -> list[tuple]:
    files = [
        (f"part-{i}", at(day, second=0.000001))
        for i, day in enumerate([3, 3, 5, 6, 8, 12])
    ]
    rows = [
        (
            rng.choice(SYMBOLS + LONG_SYMBOLS),
            rng.choice(PRICES),
            _randomly_nullify(rng, _random_timestamp(rng)),
            *rng.choice(files),
        )
        for _ in range(700)
    ]
    return _shuffle_with_duplicates(rng, rows)


def _generate_raw_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for i in range(400):
        timestamp = _random_timestamp(rng)
        timestamp_variants = [
            timestamp.isoformat(),
            timestamp.astimezone(timezone(timedelta(hours=-8))).isoformat(),
            timestamp.isoformat().replace("+00:00", "Z"),
            timestamp.replace(tzinfo=None).isoformat(" "),
            timestamp.date().isoformat(),
            rng.choice(
                [
                    None,
                    "",
                    "2025",
                    "10:30:00",
                    "2025-02-30T00:00:00Z",
                    "soon",
                    1735689600,
                ]
            ),
        ]
        tick = {
            "symbol": rng.choice([*SYMBOLS, *LONG_SYMBOLS, 7, True]),
            "price": rng.choice(
                [*PRICES, 3, None, "1.5", "NaN", True, [1], {"bid": 1}]
            ),
            "timestamp": rng.choice(timestamp_variants),
        }
        line = json.dumps(tick, ensure_ascii=rng.random() < 0.5)
        if rng.random() < 0.15:
            line = rng.choice(
                [
                    "",
                    " ",
                    "null",
                    "{}",
                    line[:-1],
                    f"[{line}]",
                    f"{line} x",
                    line * 2,
                    f" {line} ",
                ]
            )
        rows.append((f"raw/data_{i // 3}.json", _random_timestamp(rng), line))
    return _shuffle_with_duplicates(rng, rows)


def _generate_response_rows(rng: random.Random) -> list[tuple]:
    rows = []
    for request_id in range(700):
        symbol = rng.choice([*SYMBOLS, *LONG_SYMBOLS, 7])
        price = rng.choice(
            [
                *PRICES[:13],
                "1.01",
                " 2 ",
                "1e2",
                "-Inf",
                "NAN",
                "1,5",
                "2 A",
                "",
                None,
                True,
                [1],
            ]
        )
        flat_payload = {"symbol": symbol, "price": price}
        payloads = [flat_payload] * 3 + [
            {"price": price},
            {"data": {"s": symbol, "p": price}},
            {"data": json.dumps(flat_payload)},
        ]
        body = json.dumps(rng.choice(payloads), indent=rng.choice([None, 1]))
        if rng.random() < 0.12:
            body = rng.choice(
                [
                    None,
                    "",
                    "{}",
                    " { \n} ",
                    "[]",
                    "null",
                    '"ok"',
                    body[:-1],
                    f"[{body}]",
                    f"{body}!",
                ]
            )
        status = rng.choice([200] * 6 + [204, 399, 400, 503, None])
        url = f"https://feed.example/{rng.randrange(5)}"
        latency = _randomly_nullify(rng, rng.randrange(5) * 100)
        rows.append(
            (
                request_id,
                rng.randrange(1, 6),
                url,
                status,
                body,
                _random_timestamp(rng),
                latency,
            )
        )
    return _shuffle_with_duplicates(rng, rows)


def _generate_run_rows(rng: random.Random) -> list[tuple]:
    stages = ["ingest", "curate", "copy", "merge"]
    states = ["SUCCEEDED"] * 9 + ["FAILED", "ABORTED", "TIMED_OUT"]
    rows = []
    for run_id in range(300):
        start = _random_timestamp(rng)
        end = _randomly_nullify(
            rng, start + timedelta(seconds=rng.choice([-5, 0, 1.5, 60, 300, 300, 3600]))
        )
        run = (run_id, rng.randrange(40), rng.choice("ab"), rng.choice(stages))
        sizes = (_randomly_nullify(rng, rng.randrange(9)), rng.randrange(999))
        rows.append(
            (
                *run,
                _randomly_nullify(rng, rng.randrange(320), 0.5),
                rng.choice(states),
                start,
                end,
                *sizes,
                None,
            )
        )
    long_chain = [
        (
            1000 + step,
            99,
            "a",
            "copy",
            999 + step,
            "FAILED",
            at(9, minute=step),
            None,
            None,
            None,
            "lost",
        )
        for step in range(20)
    ]
    return rows + long_chain


def _generate_metric_rows(rng: random.Random) -> list[tuple]:
    names = ["failed_tasks"] * 4 + ["Failed_Tasks", "heap_percent"]
    values = [0.0, 0.0, 0.5, 0.1, 0.2, 0.7, 1.0, 2.0, -1.0, None, NAN, INF]
    rows = [
        (
            rng.choice("abc"),
            _randomly_nullify(rng, rng.randrange(320)),
            rng.choice(names),
            _randomly_nullify(rng, _random_timestamp(rng)),
            rng.choice(values),
        )
        for _ in range(900)
    ]
    return _shuffle_with_duplicates(rng, rows)


def _generate_arrival_rows(rng: random.Random) -> list[tuple]:
    delays = [
        0,
        1,
        1,
        1,
        300,
        599.999999,
        600,
        900,
        899.999999,
        4000,
        -600,
        -600.000001,
        -1e6,
    ]
    rows = [
        (
            job,
            name,
            event_time,
            value,
            (event_time or at()) + timedelta(seconds=rng.choice(delays)),
        )
        for job, _, name, event_time, value in _generate_metric_rows(rng)
    ]
    return [row for row in rows if row[-1] <= at(10, 3, 16)]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every snapshot table, keyed by table name."""
    rng = random.Random(seed)
    return {
        "quote_responses": _generate_response_rows(rng),
        "quote_sources": [
            (1, "plain", "https://one.example", "symbol", "price"),
            (2, "nested", "https://two.example", "data.s", "data.p"),
            (3, "mixed", "https://three.example", "data.symbol", "price"),
        ],
        "raw_ticks": _generate_raw_rows(rng),
        "curated_ticks": _generate_curated_rows(rng),
        "staged_prices": _generate_dated_ticks(rng, 200),
        "fact_prices": _generate_fact_rows(rng),
        "load_ledger": [
            ("year=2025/month=1/day=1/", at(12, second=0.000001)),
            ("year=2025/month=1/day=1/", at(2)),
            ("year=2025/month=1/day=2/", at(12)),
            ("year=2025/month=01/day=05/", at(20)),
            ("year=2025/month=1/day=6/", None),
            ("year=2025/month=1/day=9/", at(20)),
            ("year=2025/", at(20)),
            (UNDATED.path, at(4)),
            (None, at(20)),
        ],
        "job_runs": _generate_run_rows(rng),
        "job_metrics": _generate_metric_rows(rng),
        "metric_arrivals": _generate_arrival_rows(rng),
        "alarm_rules": [
            ("any", "failed_tasks", "sum", 300, 1.0, ">=", 1),
            ("lasting", "failed_tasks", "max", 300, 0.0, ">", 3),
            ("mean", "heap_percent", "avg", 900, 0.5, "<=", 2),
            ("thin", "heap_percent", "count", 3600, 3.0, "<", 1),
            ("each second", "failed_tasks", "min", 1, 5.0, "<", 2),
            ("silent", "disk_percent", "count", 60, 1.0, "<", 1),
            ("no period", "failed_tasks", "sum", 0, 1.0, ">=", 1),
            ("no evaluation", "failed_tasks", "sum", 300, 1.0, ">=", 0),
            ("odd statistic", "failed_tasks", "p99", 300, 1.0, ">=", 1),
            ("odd comparison", "failed_tasks", "sum", 300, 1.0, "==", 1),
        ],
    }


def write_snapshot(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write a snapshot as Parquet. Omitted tables are empty. Requires an active SparkSession to parse the schemas."""
    for name, ddl in TABLE_SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
