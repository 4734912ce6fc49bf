"""Small test datasets. All names, counts and malformed lines are synthetic."""

import math
import random
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from casemart.operators.star import Star
from casemart.schemas import (
    CASE_FEED,
    CUMULATIVE_FEED,
    FEED_LINES,
    STAGED_FEED,
    STAR_TABLES,
)

INPUT_TABLES = (CASE_FEED, CUMULATIVE_FEED, FEED_LINES, STAGED_FEED, *STAR_TABLES)

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "array<double>": pa.list_(pa.float64()),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

EXAMPLE_FEED = """\
RowId,ObservationDate,Province/State,Country/Region,Confirmed,Deaths,Recovered
1,06/01/2020,North,Alpha,40000,2000,10000
2,06/02/2020,North,Alpha,41000,2100,12000
3,06/01/2020,,Alpha,1000,,
4,06/02/2020,Unknown,Alpha,1100,10,50
5,06/01/2020,North,Beta,50000,5000,100
6,06/01/2020,,Gamma,50001,500,25000
7,06/02/2020,NA,"Delta, South",300.0,30,0
8,06/02/2020,NA,"Delta, South",300.0,30,0
9,07/01/2020,,Côte d'Epsilon,,0,0
10,06/30/2020,,Zeta,200,7,250
11,06/30/2020,,Eta,-5,7,1
12,0,0,0,999,999,999
13,not-a-date,,Theta,999,999,999
14,,,Theta,999,999,999
15,02/30/2020,,Theta,999,999,999
"""

COUNTRIES = [
    "Val d'Ébrune",
    "val d'ébrune ",
    "Val d'E\N{COMBINING ACUTE ACCENT}brune",
    "Autres",
    "",
    "NA",
    'Isles of "Tarnel", Outer',
    "UVR",
    "Ulmarre",
    "\N{FULLWIDTH LATIN CAPITAL LETTER Z}eta",
    "\N{MATHEMATICAL BOLD CAPITAL A}lpha",
    "Велмория",
    "back\\slash",
]
PROVINCES = [
    "Unknown",
    "Autres",
    "Marl",
    "marl ",
    "Marle",
    "Merle",
    "Perle",
    "Old  Town",
    "old town",
    "two\nlines",
    "x",
    "",
    "北区" * 140,
]
INVALID_DATES = [
    None,
    "",
    "0",
    "0.0",
    "NA",
    "2024",
    "4/5/24",
    "02/30/2024",
    "13/01/2024",
    "2023-02-29",
    "0000-01-01",
    "2024-4-5",
    " 04/05/2024",
    "04/05/2024\n",
    "04/05/2024 10:00:00",
    "2024-04-05T10:00:00",
    "2024-04-05 10:61:00",
    "2024-04-05 10:00",
    "+2024-04-05",
    "4/5/20245",
]
EDGE_CASE_DATES = ["01/01/1970", "0999-12-31", "2/29/2400", "2024-02-29 23:59:59"]
REMARKS = [
    None,
    "",
    "n/a",
    " padded ",
    'say "hi", twice',
    "a\nb",
    "a\r\nb",
    "a\rb",
    "in\\",
    '\\"',
]

HEADER = "ObservationDate,Province/State,Country/Region,Confirmed,Deaths,Recovered"
DELIVERED_FILES = {
    1: [
        HEADER,
        "6/1/2024,North,Alpha,300.0,1.5e+02,-3",
        '"6/1/2024","North","Alpha","300.0","+2","NA"',
        "",
        '2024-06-02,"Old ""Town"", Upper", Alpha ,7',
        "2024-06-02,,,,,",
        "never,North,Alpha,12 cases,1,1",
        HEADER,
    ],
    2: [
        '\N{BYTE ORDER MARK}"Deaths",Confirmed,Suspected,Confirmed,Recovered,Country/Region,'
        "Province/State,ObservationDate,",
        "1,2,99,junk,3,Beta,NA,2024-06-03 10:00:00,",
        f'1,2,99,,3,Beta,"{"x, " * 3000}",6/3/2024',
    ],
    3: [HEADER, '6/1/2024,North,Alpha,"1,204",0,0', "6/1/2024,North,Alpha, 1,.5,5."],
    4: [
        HEADER,
        '6/1/2024,North,Alpha,1,1,"1',
        '6/1/2024,No"rth',
        '"a"b,c',
        "1,2,3,4,5,6,",
        " ",
    ],
    5: [HEADER],
    6: ["", "6/1/2024,North,Alpha,1,1,1"],
    7: [None, "6/1/2024,North,Alpha,1,1,1"],
    8: ['"ObservationDate,Confirmed', "6/1/2024,1"],
    9: [HEADER.replace("Deaths", "deaths"), "6/1/2024,North,Alpha,1,1,1"],
    10: ["\N{BYTE ORDER MARK}", "x"],
    11: [""],
}


def make_feed_with_unclosed_quotes(malformed_rows: Sequence[int]) -> str:
    """Build a 1,000-row CSV feed with an unclosed quote in the province of the given rows."""
    provinces = ['"North' if row in malformed_rows else "North" for row in range(1000)]
    return "\n".join(
        [HEADER, *[f"6/1/2020,{province},Alpha,1,0,0" for province in provinces], ""]
    )


def make_df(spark: SparkSession, ddl: str, rows: Sequence[tuple]) -> DataFrame:
    return spark.createDataFrame(_arrow_table(ddl, rows), ddl)


def make_star(
    spark: SparkSession, locations: list, days: list[date], facts: list
) -> Star:
    """Build a star schema whose date keys are zero-based indexes into ``days``."""
    tables = [
        locations,
        [make_date_member(key, day) for key, day in enumerate(days)],
        facts,
    ]
    return Star.of(
        *[make_df(spark, table.ddl, rows) for table, rows in zip(STAR_TABLES, tables)]
    )


def write(dataset_dir: Path, **tables: list[tuple]) -> str:
    """Write a dataset directory. Omitted tables are written empty."""
    for table in INPUT_TABLES:
        arrow_table = _arrow_table(table.ddl, tables.get(table.name, []))
        pq.write_table(arrow_table, dataset_dir / f"{table.name}.parquet")
    return str(dataset_dir)


def _arrow_table(ddl: str, rows: Sequence[tuple]) -> pa.Table:
    types = {
        name: ARROW_TYPES[sql_type] for name, sql_type in map(str.split, ddl.split(","))
    }
    records = [dict(zip(types, row, strict=True)) for row in rows]
    return pa.Table.from_pylist(records, pa.schema(types))


def make_date_member(key: int, day: date) -> tuple:
    return key, day, day.day, day.month, day.year, math.ceil(day.month / 3)


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table. Each table's helper lists the cases it covers."""
    rng = random.Random(seed)
    locations, dates, facts = _make_warehouse_rows(rng)
    return {
        "dim_location": locations,
        "dim_date": dates,
        "fact_cases": facts,
        "staged_feed": _make_staged_rows(rng, locations, dates, facts),
        "case_feed": _make_raw_feed_rows(rng),
        "cumulative_feed": _make_cumulative_feed_rows(rng),
        "feed_lines": [
            (file_id, line_no, text)
            for file_id, lines in DELIVERED_FILES.items()
            for line_no, text in enumerate(lines, start=1)
            if text is not None
        ],
    }


def _make_warehouse_rows(rng: random.Random) -> tuple[list, list, list]:
    """Generate rows with sparse, unordered keys, missing dates, unused dimension members, orphan
    facts, tied and negative totals, spikes, and one fact duplicated to a third of the table.
    """
    location_names = [(province, COUNTRIES[0]) for province in PROVINCES]
    location_names += [
        (province, country) for country in COUNTRIES[1:] for province in PROVINCES[1:3]
    ]
    days = [
        date(2023, 11, 22) + timedelta(day) for day in range(110) if day not in (9, 50)
    ]
    locations = [
        (key, *names)
        for key, names in zip(
            _sample_even_keys(rng, len(location_names)), location_names
        )
    ]
    dates = [
        make_date_member(key, day)
        for key, day in zip(_sample_even_keys(rng, len(days)), days)
    ]

    facts = []
    for location_id, _, _ in locations[:-2]:
        scale = rng.choice([0, 3, 80, 2000])
        phase = rng.uniform(0, 6)
        report_probability = rng.choice([0.1, 0.8, 1])
        for offset in range(rng.choice([0, 0, 30]), rng.choice([60, 107, 107])):
            if rng.random() < report_probability:
                base_cases = (
                    scale
                    * math.exp(math.sin(phase + offset / 10))
                    * rng.uniform(0.8, 1.2)
                )
                cases = (
                    round(8 * base_cases * rng.choices([1, 9, -1], [40, 1, 1])[0]) / 8
                )
                facts.append(
                    (location_id, dates[offset][0], cases, cases // 16, cases // 2, 0)
                )

    valid_location_id = locations[0][0]
    valid_date_id = dates[40][0]
    locations += [
        (1000, "x", "Exactly"),
        (1002, "x", "Just over"),
        (1004, "x", "Minus"),
    ]
    facts += [
        (1000, valid_date_id, 50000.0, 90000.0, 0.0, 0),
        (1002, valid_date_id, 50000.5, 90000.0, 62.5, 0),
    ]
    facts += [
        (1004, valid_date_id, -0.5, -1.0, 1.0, 3),
        (1004, valid_date_id, -0.0, 0.0, 0.0, 0),
    ]
    facts += [
        (*keys, 7.0, 1.0, 1.0, 0)
        for keys in [(3, valid_date_id), (valid_location_id, 3), (3, 3)]
    ]
    facts += [(valid_location_id, valid_date_id, 1.0, 0.0, 0.125, 0)] * (
        len(facts) // 2
    )
    rng.shuffle(facts)
    return locations, dates, facts


def _sample_even_keys(rng: random.Random, count: int) -> list[int]:
    return rng.sample(range(2, 2 * count + 2, 2), count)


def _make_staged_rows(
    rng: random.Random, locations: list, dates: list, facts: list
) -> list[tuple]:
    """Denormalize the facts, drop or duplicate a few, and add rows for a new location and date."""
    locations_by_id = {
        key: (province, country or None) for key, province, country in locations
    }
    dates_by_id = {key: day for key, day, *_ in dates}
    staged_rows = [
        (dates_by_id[date_id], *locations_by_id[location_id], *measures)
        for location_id, date_id, *measures in facts
        if location_id in locations_by_id and date_id in dates_by_id
        for _ in range(rng.choices([1, 0, 2], [60, 1, 1])[0])
    ]
    unmatched_rows = [
        (date(2023, 12, 1), "New", country, 0.5, 0.0, 0.0, 0) for country in (None, "")
    ]
    return staged_rows + unmatched_rows


def _make_raw_feed_rows(rng: random.Random) -> list[tuple]:
    """Generate rows with every date format, null markers, NaN, early and very late arrivals, gaps
    of exactly three days, ids out of arrival order, and one row duplicated to a third of the feed.
    """
    counts = [None, math.nan, 0.0, -0.0, -40.0, 0.125, 3.0, 700.0, 26000.0, -26000.0]
    rows = []
    for _ in range(900):
        received_at = datetime(2024, 2, 20) + rng.randrange(110) * timedelta(hours=12)
        day = received_at - timedelta(days=rng.choice([0, 0, 1, 2, 4, 14, 15, 70, -1]))
        valid_dates = [
            f"{day:%m/%d/%Y}",
            f"{day.month}/{day.day}/{day:%Y}",
            str(day.date()),
            str(day),
        ]
        raw_date = rng.choice(
            rng.choices([valid_dates, INVALID_DATES, EDGE_CASE_DATES], [40, 8, 1])[0]
        )
        province = rng.choice([None, "n/a", "Newland", *PROVINCES[:4], *PROVINCES[-4:]])
        country = rng.choice([None, COUNTRIES[0], COUNTRIES[0], *COUNTRIES])
        measures = rng.choices(counts, k=3)
        rows.append(
            (raw_date, province, country, *measures, rng.choice(REMARKS), received_at)
        )
    duplicate_row = (
        "3/9/2024",
        "Marl",
        COUNTRIES[0],
        2.0,
        None,
        1.0,
        None,
        datetime(2024, 3, 10, 2, 30),
    )
    rows += [duplicate_row] * (len(rows) // 2)
    row_ids = rng.sample(range(-50, 10**12), len(rows))
    return [(row_id, *row) for row_id, row in zip(row_ids, rows)]


def _make_cumulative_feed_rows(rng: random.Random) -> list[tuple]:
    """Generate rows with nulls, decreasing totals, same-timestamp revisions and multi-week gaps."""
    rows = []
    for row_id in rng.sample(range(10_000), 500):
        day = date(2024, 3, 20) + timedelta(rng.randrange(20))
        received_at = datetime(2024, 3, 24, 23, 59) + timedelta(
            rng.choice([0, 0, 1, 9, 12, 40])
        )
        province = rng.choice([None, "Unknown", "NA", "", "Marl"])
        location = province, rng.choice([None, *COUNTRIES[:5]])
        totals = [rng.choice([None, float(rng.randrange(1000))]) for _ in range(3)]
        rows.append(
            (
                row_id,
                rng.choices([day, None], [20, 1])[0],
                *location,
                *totals,
                received_at,
            )
        )
    return rows
