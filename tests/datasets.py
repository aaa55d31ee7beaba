"""A small synthetic test dataset with nulls, ties, duplicates, hot keys and boundary timestamps."""

import random
from collections.abc import Mapping, Sequence
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq

from tests.support import make_arrow_table, at
from tillhouse.sources.inputs import INPUT_SCHEMAS
from tillhouse.sources.invoice_csv import HEADER

# Sampling is skewed towards each pool's first value. The last two codes sort differently by code point and UTF-16 unit.
STOCK_CODES = ["A", "a", "A ", "9999", "10000", "B", "POST", "", "～", "\U0001f600"]
CUSTOMER_IDS = [7, -1, 0, 2**40, 16_777_217, *range(10, 32)]
COUNTRIES = ["France", "france", "France ", "Côte", "Côte", ""]
DESCRIPTIONS = ["Mug", "mug", "", "Unknown", 'Frame 7", wide']
QUANTITIES = [1, 2, 2, 0, -3, 12, 1000]
PRICES = [
    "2.5",
    "2.5",
    "2.4",
    "0",
    "-1.005",
    "0.005",
    "0.5",
    "12.5",
    "12.5001",
    "999.9999",
]
TIMESTAMPS = [
    "2020-03-01 10:00:00",
    "2020-03-02 10:00:00",
    "2020-03-02 10:00:00.000001",
    "2020-03-01 23:59:59.999999",
    "2020-03-28 12:00:00",
    "2020-03-29 12:00:00",
    "2019-12-31 23:30:00",
    "2020-01-01 00:00:00",
    "2020-02-29 12:00:00",
    "2020-07-31 23:59:59",
    "2020-08-01 00:00:00",
    "2020-09-30 23:59:59",
    "2020-10-01 00:00:00",
    "2020-10-31 23:59:59",
    "2020-11-01 00:00:00",
    "2020-12-24 12:00:00",
    "2021-01-03 09:00:00",
    "2021-01-29 23:59:59",
    "2021-01-30 00:00:00",
]
INGESTION_TIMES = [
    "2020-03-08 23:59",
    "2020-03-09",
    "2019-12-30",
    "2020-08-02",
    "2020-12-01",
    "2021-01-01",
    "2021-02-01",
]
START_DATES = [
    "2019-07-01",
    "2019-08-15",
    "2019-09-01",
    "2019-09-01 00:00:01",
    "2019-12-02",
    "2019-12-03",
]
DAYS = [
    "2019-09-01",
    "2019-08-31",
    "2019-09-30",
    "2019-10-01",
    "2019-06-15",
    "2020-03-01",
    "2021-02-03",
]

# Value pools for each raw CSV field. Some values are deliberately malformed.
RAW_FIELDS = [
    ["1", "2", "10", "C3", "c4", "#5", ""],
    ["A", "B", " B", '"N,1"', "\U0001f600", ""],
    ["Mug", '"Frame 7"", wide"', '""', "back\\slash", '"ends in \\"', " ", "null", ""],
    ["1", "-2", "2147483647", "2147483648", "1.5", "two", '"3"', ""],
    [
        "2021-02-03 23:27:00",
        "2021-04-04 02:30:00",
        "2019-09-01 00:00:00",
        "2021-02-30 10:15:00",
        "17/03/2021 09:40",
        "",
    ],
    ["2.50", "0.0049", "-1", "free", '"2,50"', "3.2.5", ""],
    ["7.0", "7", "16777217.0", "9007199254740993.0", "99", "10.5", "guest", ""],
    ["France", "Spain", '"Korea, South"', "France ", ""],
]


def write(data_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write all input tables to ``data_dir`` as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, ddl in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(ddl, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate all input tables, sampling from value pools small enough to produce every kind of tie."""
    sampler = _RandomSampler(seed)
    prior_stock_codes = [*STOCK_CODES[:7], *"UVWXYZ"]

    def generate_date_parts() -> tuple:
        day = sampler.or_null(DAYS)
        if day is None:
            return (None,) * 7
        timestamp = at(day)
        return (
            day,
            timestamp.year,
            sampler.or_null([timestamp.month]),
            timestamp.day,
            1,
            1,
            (timestamp.month + 2) // 3,
        )

    return {
        "invoice_lines": _lines(sampler),
        "invoice_csv": _generate_raw_lines(sampler),
        "prior_fact": _generate_fact_rows(sampler),
        "prior_dim_customer": _generate_scd_rows(
            sampler,
            90,
            lambda: (sampler.skewed(CUSTOMER_IDS[:16]), sampler.or_null(COUNTRIES)),
        ),
        "prior_dim_product": _generate_scd_rows(
            sampler,
            50,
            lambda: (sampler.skewed(prior_stock_codes), sampler.skewed(DESCRIPTIONS)),
        ),
        "prior_dim_country": _generate_scd_rows(
            sampler, 12, lambda: (sampler.skewed([*COUNTRIES[:4], "Peru"]),)
        ),
        "prior_dim_date": _generate_scd_rows(sampler, 30, generate_date_parts),
    }


class _RandomSampler(random.Random):
    def skewed(self, pool: Sequence):
        return pool[0] if self.random() < 0.33 else self.choice(pool)

    def or_null(self, pool: Sequence):
        return None if self.random() < 0.1 else self.skewed(pool)


def _lines(sampler: _RandomSampler) -> list[tuple]:
    invoices = [
        "500",
        "",
        "c7",
        " C8",
        "J9",
        *map(str, range(90, 135)),
        *(f"C{n}" for n in range(15)),
    ]
    lines = []
    for _ in range(700):
        stock_code = sampler.or_null(STOCK_CODES)
        descriptions = (
            DESCRIPTIONS
            if stock_code in STOCK_CODES[:3]
            else [f"Gift {stock_code}", f"Gift {len(stock_code or '')}"]
        )
        pools = (descriptions, QUANTITIES, TIMESTAMPS, PRICES, CUSTOMER_IDS, COUNTRIES)
        lines.append(
            (
                sampler.or_null(invoices),
                stock_code,
                *map(sampler.or_null, pools),
                sampler.skewed(INGESTION_TIMES),
            )
        )
    reingested_lines = [
        (*row[:-1], sampler.choice(INGESTION_TIMES))
        for row in sampler.sample(lines, 40)
    ]
    edge_case_lines = [
        ("200", "UNPRICED", None, None, None, None, 900, None, INGESTION_TIMES[0]),
        (
            "C201",
            "RETURNED",
            "Lamp",
            -1,
            "2021-01-31 08:00",
            "30",
            901,
            "Norway",
            INGESTION_TIMES[-1],
        ),
        (
            "202",
            "OLD",
            "Relic",
            1,
            "1969-12-31 23:59:59.5",
            "1",
            902,
            "Peru",
            INGESTION_TIMES[0],
        ),
        (*[None] * 8, INGESTION_TIMES[0]),
    ]
    return [
        *lines,
        *reingested_lines,
        *lines[:20],
        *[lines[0]] * 30,
        *edge_case_lines,
        *edge_case_lines[-1:],
    ]


def _generate_raw_lines(sampler: _RandomSampler) -> list[tuple]:
    rows = [("only a header.csv", 1, HEADER)]
    for file_name in ["till 1.csv", "a+b=c%20.csv", "_kasse-ö.csv", "4.csv"]:
        rows.append((file_name, 1, HEADER.replace("_", sampler.choice("_ "))))
        for line_number in range(2, 90, 2):
            fields = [*map(sampler.skewed, RAW_FIELDS), "checked", '"by, hand"']
            rows.append(
                (
                    file_name,
                    line_number,
                    ",".join(fields[: sampler.choice([8] * 12 + [0, 1, 4, 7, 9, 10])]),
                )
            )
    return [
        *rows,
        ("4.csv", 100, HEADER),
        ("4.csv", 101, ",,,,,,,"),
        ("4.csv", 3_000_000, "9,A"),
    ]


def _generate_scd_rows(
    sampler: _RandomSampler, count: int, generate_attributes
) -> list[tuple]:
    surrogate_keys = sampler.sample(range(1, count + count // 5), count)
    return [
        (
            key,
            *generate_attributes(),
            sampler.random() < 0.5,
            sampler.choice(START_DATES),
            sampler.choice([None, None, *START_DATES]),
        )
        for key in surrogate_keys
    ]


def _generate_fact_rows(sampler: _RandomSampler) -> list[tuple]:
    rows = []
    for fact_id in range(1, 900, 3):
        foreign_keys = [sampler.or_null(range(1, limit)) for limit in (110, 62, 15, 37)]
        quantity = sampler.or_null(QUANTITIES)
        price = sampler.or_null(PRICES)
        revenue = None if None in (quantity, price) else quantity * Decimal(price)
        rows.append(
            (
                fact_id,
                *foreign_keys,
                str(sampler.skewed(range(40))),
                quantity,
                price,
                revenue,
                sampler.or_null(DAYS),
            )
        )
    return rows
