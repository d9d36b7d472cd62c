"""Small source archives for the tests. All names, phone numbers and addresses are synthetic."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from histore.sources.schemas import SCHEMAS

T1, T2, T3, T4 = (datetime(2024, 3, day, 2, 30) for day in (8, 9, 10, 11))

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_table(path: Path, name: str, rows: list[dict]) -> None:
    """Write one Parquet file using a source's schema. Missing columns are filled with nulls."""
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in SCHEMAS[name].items()
        ]
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def write_archive(archive_dir: Path, **tables: list[dict]) -> str:
    """Write every source table. Tables that are not provided are written empty."""
    archive_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        write_table(archive_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(archive_dir)


def make_customer(run, key, **values):
    return {
        "run_ts": run,
        "c_custkey": key,
        **{f"c_{name}": value for name, value in values.items()},
    }


def make_order(run, key, custkey=1, **values):
    columns = {f"o_{name}": value for name, value in values.items()}
    return {
        "run_ts": run,
        "o_orderkey": key,
        "o_custkey": custkey,
        "o_orderdate": date(2024, 3, 1),
        **columns,
    }


def line(run, key, partkey=1, **values):
    columns = {f"l_{name}": value for name, value in values.items()}
    return {
        "run_ts": run,
        "l_orderkey": key,
        "l_partkey": partkey,
        "l_shipdate": date(2024, 3, 2),
        **columns,
    }


def make_master_entry(run, key, segment, vip_flag=False, manager_id=7):
    return {
        "run_ts": run,
        "customer_id": key,
        "segment": segment,
        "vip_flag": vip_flag,
        "manager_id": manager_id,
    }


NOON = T2 + timedelta(hours=10)
EVENING = T2 + timedelta(hours=17)
SCENARIO_RUNS = [T1, T2, NOON, EVENING, T3]


def make_scenario_tables() -> dict[str, list[dict]]:
    """Build a scenario small enough to verify by hand: five runs, three of them on the same day.

    Customer 1 changes market segment repeatedly, customer 2 is deleted twice, and customer 3 first appears
    two runs after their order. The four line items are priced at 80, 10 (later 15), 3 and 2.
    """
    segments_by_customer = {1: "ACDDF", 2: "B B  ", 3: "   EE"}
    january_date = date(2024, 1, 8)
    prices_by_line = {
        (10, 1): [80] * 5,
        (11, 2): [10, 10, 15, 15, 15],
        (12, 3): [3, 3, 3, 3, 0],
        (13, 4): [0, 2, 2, 2, 2],
    }
    return {
        "src_customer": [
            make_customer(
                run, key, mktsegment=segment, name="" if run >= EVENING else None
            )
            for key, segments in segments_by_customer.items()
            for run, segment in zip(SCENARIO_RUNS, segments)
            if segment != " "
        ],
        "src_orders": [
            *(make_order(run, 10, 1, orderdate=january_date) for run in SCENARIO_RUNS),
            *(
                make_order(run, 11, 2, orderdate=january_date)
                for run in SCENARIO_RUNS[:-1]
            ),
            *(
                make_order(run, 12, 1, orderstatus="O" if run == T1 else "F")
                for run in SCENARIO_RUNS
            ),
            *(make_order(run, 13, 3) for run in SCENARIO_RUNS[1:]),
        ],
        "src_lineitem": [
            line(run, *key, extendedprice=Decimal(price), discount=Decimal(0))
            for key, prices in prices_by_line.items()
            for run, price in zip(SCENARIO_RUNS, prices)
            if price
        ],
    }


_RUNS = [
    T1,
    T2,
    T2 + timedelta(hours=5),
    T2 + timedelta(hours=9, microseconds=1),
    T3,
    T4,
    T4 + timedelta(days=3),
]
_TEXTS = [None, "", "a", "A", "a ", "a|", "|a", "é", "é", "\U0001f600", "ｚ", "x\ty\n"]
_AMOUNTS = [
    None,
    *map(Decimal, ("0.00", "-0.50", "0.05", "17.00", "123.45", "99999999.99")),
]
_RATES = [None, *map(Decimal, ("0.00", "0.05", "0.10", "1.00"))]
_CSV_FIELDS = [
    [
        "7",
        " 8 ",
        "-3",
        "009.0",
        '"5"',
        '" 6"',
        "",
        "1.5",
        "+4",
        "x",
        "9223372036854775808",
        "٣",
        "4\t",
    ],
    [
        "A",
        " b ",
        '"c,d"',
        '"say ""hi"""',
        "",
        '""',
        '"open',
        'st"ray',
        '"a" ',
        "Ö",
        "a\rb",
        '""""',
    ],
    ["true", "FALSE", " True ", '"true"', "", " ", "yes", "1"],
    ["40", "41.0", "", " ", '""', "n/a", "-9223372036854775808", "4,5"],
]


def make_messy_tables(seed: int) -> dict[str, list[dict]]:
    """Generate low-cardinality tables in which nulls, conflicts, ties, gaps and reverted values are common.

    The set of runs can also differ between tables.
    """
    rng = random.Random(seed)
    choice = rng.choice
    customer_ids = [None, *range(1, 16)]

    def random_date_near(run):
        return choice(
            [
                None,
                date(2023, 12, 30),
                *(run.date() - timedelta(days) for days in (0, 0, 0, 1, 2, 35)),
            ]
        )

    def random_time_near(run):
        return run + choice([-1, 0, 0, 1]) * choice(
            [timedelta(microseconds=1), timedelta(hours=1), timedelta(days=1)]
        )

    def make_snapshots(keys, **generators):
        rows, states = [], {}
        for run in sorted(rng.sample(_RUNS, len(_RUNS) - 1)):
            for index, key in enumerate(keys):
                if index not in states and rng.random() < 0.6:
                    continue
                state = states.setdefault(
                    index,
                    {column: generate(run) for column, generate in generators.items()},
                )
                for _ in range(choice([0, 1, 1, 1, 1, 2, 3])):
                    state.update(
                        {
                            column: generate(run)
                            for column, generate in generators.items()
                            if rng.random() < 0.2
                        }
                    )
                    rows.append({**key, **state, "run_ts": run})
        rng.shuffle(rows)
        return rows

    def one_of(values):
        return lambda run: choice(values)

    random_text = one_of(_TEXTS)
    random_amount = one_of(_AMOUNTS)
    random_rate = one_of(_RATES)
    feed = [
        {
            "change_id": change_id,
            "c_custkey": choice([None, 1, 1, 1, 2, 3, 99]),
            "c_phone": choice([None, "", "1"]),
            "c_acctbal": choice(_RATES[:2]),
            "changed_at": (changed_at := random_time_near(choice(_RUNS))),
            "sent_at": changed_at + timedelta(hours=choice([-1, 0, 0, 1, 2, 90])),
        }
        for change_id in rng.sample(range(-100, 200), 90)
    ]
    return {
        "src_customer": make_snapshots(
            [{"c_custkey": key} for key in customer_ids],
            c_name=random_text,
            c_address=lambda run: choice(
                [
                    None,
                    " ",
                    choice(["Yard {}", " YARD {} ", "É {}"]).format(choice(range(60))),
                ]
            ),
            c_nationkey=one_of([None, 0, 1]),
            c_phone=lambda run: choice(
                [None, "000-000", choice(["0-{}", "(0) {}"]).format(choice(range(60)))]
            ),
            c_acctbal=random_amount,
            c_mktsegment=random_text,
            c_comment=random_text,
        ),
        "src_orders": make_snapshots(
            [{"o_orderkey": key} for key in [None, *range(2**33, 2**33 + 24)]],
            o_custkey=one_of([*customer_ids, 99]),
            o_orderstatus=one_of([None, "", "O", "o", "F"]),
            o_totalprice=random_amount,
            o_orderdate=lambda run: (
                date(2099, 1, 1)
                if run == _RUNS[-1] and rng.random() < 0.5
                else random_date_near(run)
            ),
            o_orderpriority=random_text,
            o_clerk=random_text,
            o_shippriority=one_of([None, 0]),
            o_comment=random_text,
        ),
        "src_lineitem": make_snapshots(
            [
                {
                    "l_orderkey": key,
                    "l_linenumber": choice([None, 1, 2]),
                    "l_partkey": choice([None, *range(14)]),
                }
                for key in [None, *range(2**33 + 2, 2**33 + 26)] * 5
            ],
            l_suppkey=one_of([None, 1, 2]),
            l_quantity=random_amount,
            l_extendedprice=random_amount,
            l_discount=random_rate,
            l_tax=random_rate,
            l_returnflag=one_of([None, "", "R"]),
            l_shipdate=random_date_near,
            l_commitdate=random_date_near,
            l_receiptdate=random_date_near,
            l_shipmode=one_of([None, "VAN"]),
        ),
        "customer_master": make_snapshots(
            [
                {
                    "customer_id": choice(
                        ["{}", " {} ", "00{}", "{}.0", "{}.5", "{}.49", "K-{}"]
                    ).format(key)
                }
                for key in customer_ids * 2
            ],
            segment=random_text,
            vip_flag=one_of([None, True, False]),
            manager_id=one_of([None, -1, 7, 8]),
        ),
        "master_csv_lines": [
            {
                "file_id": file_id,
                "line_no": line_no,
                "line_text": ",".join(
                    map(choice, _CSV_FIELDS[: choice([0, 3, *[4] * 9])])
                ),
            }
            for file_id in (-1, 5)
            for line_no in rng.sample(range(1, 200), 150)
        ],
        "contact_feed": feed + rng.choices(feed, k=20),
        "asof_requests": [
            {
                "request_id": request_id,
                "customer_id": choice([*customer_ids, 1, 1, 1, 99]),
                "order_id": choice([None, 5, *range(2**33, 2**33 + 24)]),
                "as_of_ts": choice([None, *[random_time_near(choice(_RUNS))] * 9]),
            }
            for request_id in range(-5, 200)
        ],
    }
