"""A small market dataset covering the edge cases that the jobs must handle.

All data is synthetic, including the deliberately corrupted cells and files.
"""

import math
import random
from datetime import datetime, timedelta
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gridtide.sources.catalog import DATASETS

BAD_NUMBERS = [
    None,
    "",
    "-",
    " - ",
    "n/a",
    "NaN",
    "-inf",
    "12,5",
    "1d",
    "1e3",
    ".5",
    "9" * 400,
]
BAD_TIMES = [
    None,
    "",
    "-",
    "Feb 30, 2024",
    "Feb 3, 2024 13:15 PM",
    "2024-02-03T13:15:00",
    "2024-2-3",
]

# Area 1 is a long series with a gap. Area 2 is constant and spans the spring DST transition.
# Area 3 crosses a year boundary, oscillates around zero, has misaligned timestamps and changes
# its market ID. Area 4 has one hour of data, and area 5 has no parseable rows.
AREA_TIME_RANGES = {
    1: (datetime(2024, 6, 20), 560),
    2: (datetime(2023, 3, 25), 50),
    3: (datetime(2022, 12, 30), 90),
    4: (datetime(2024, 2, 29, 23), 1),
    5: (datetime(2024, 1, 1), 3),
}
GAP_RANGE = (datetime(2024, 7, 4, 5), datetime(2024, 7, 6, 11))
SPIKES = (datetime(2024, 6, 23, 18), datetime(2024, 7, 10, 7))
SKEWED_HOUR = datetime(2024, 6, 25, 12)

_PRICE_HEADER = "Start date;End date;Germany/Luxembourg [€/MWh] x;Belgium [€/MWh] x;France [€/MWh] x"
_FLOW_HEADER = ",".join(
    f"{border} ({direction}) [MWh] x"
    for border in ("Switzerland", "France", "Netherlands")
    for direction in ("import", "export")
)
FLOW_EXPORT = f"""{_FLOW_HEADER}, Start date
"12,5","1,250",-3.5,-,,7,2024-02-03
1,2,3,4,5,6,never
"""
EXPORTS = [
    (
        "raw",
        "Day-ahead_prices_1_Hour.csv",
        f"\N{BYTE ORDER MARK}{_PRICE_HEADER}\r\n"
        "Mar 26, 2023 3:00 AM;Mar 26, 2023 4:00 AM;1,234.50;-;junk\r\n\r\n"
        "mar 26, 2023 02:00 am;never;-5.5\r\n"
        "Mar 26, 2023 3:00 AM;;7;8;9\n"
        "pending;Mar 27, 2023;1;2;3\n"
        "Figures may still change\n",
    ),
    (
        "raw",
        "Day-ahead_prices_2_Hour.csv",
        f"{_PRICE_HEADER}\n2023-03-26 03:00:00;;6;-;9",
    ),
    (
        "raw",
        "../Actual_generation.csv",
        ' Start date ;A [MW];A [MW]é;a [MW];;Note, "x";B [;Last update\n'
        'Jan 1, 2024;1;2;3;4;say "hi", twice;5;Jan 2, 2024\n'
        "Jan 1, 2023; 4 ; - ;;;;;Jan 2, 2023 1:05 PM\n",
    ),
    ("raw", "no_times" * 40 + ".csv", "From;X [MWh]\nb;2\na;1\n;\n"),
    ("raw", "header_only.csv", "Start date;X [MWh]\n"),
    ("raw", "all_dropped.csv", "Start date;X [MWh]\nsoon;1\n"),
    ("raw", "long_line.csv", "Start date;X [MWh]\nJan 1, 2023;1;\n"),
    ("raw", "blank.csv", "\N{BYTE ORDER MARK}\r\n\n"),
    ("raw", "null.csv", None),
    ("raw", "shouting.CSV", "Start date;X [MWh]\nJan 1, 2023;1\n"),
    (
        "refined",
        "refined_physical_flows_1.csv",
        'Start date,France (export) [MWh] x,Flat,Void,"Status, new",Mixed,Whole\n'
        '2023-01-01,440,7,-,b,1,"1,000"\n'
        "junk,410,7,,a,two,2\n"
        ',"1,446.00",-, - ,"say ""hi""",1,3\n'
        '2023-01-04,-,7,"",b,,4\n'
        "2023-01-05,500,7,,a\n"
        "2023-01-06\n",
    ),
    ("refined", "refined_one_column.csv", "Flat\n7\n7\n"),
    ("refined", "refined_header_only.csv", "Start date,X\n"),
    ("refined", "refined_open_quote.csv", 'Start date,X\n2023-01-01,"1\n'),
    (
        "decimal_comma",
        "physical_flows_2.csv",
        "X [MWh], Start date ,Start date, Y [MWh] ,Z [mwh]\n"
        '"12,5","Feb 3, 2024 1:15 PM",2020-01-01,"-1,250",1\n'
        '12.5,junk,2020-01-01," +7 "\n'
        '"1,000,5",2024-02-03,,-\n',
    ),
    ("decimal_comma", "startless.csv", 'X [MWh]\n"0,5"\n'),
    ("decimal_comma", "physical_flows_3.csv", FLOW_EXPORT),
    ("refined", "refined_physical_flows_4.csv", FLOW_EXPORT),
    (
        "refined",
        "units.csv",
        "A [€/MWh],B [MWh], A [$/MWh],C [€],D [€/MWh]\n1,50,9,70,-4\n-\n",
    ),
]


@cache
def tables() -> dict[str, pa.Table]:
    """Return the ten datasets and the export table, keyed by name."""
    return {name: _make_dataset(name) for name in DATASETS} | {
        "export_files": _make_export_files()
    }


def write_tables(output_dir: Path, tables_by_name: dict[str, pa.Table]) -> str:
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, table in tables_by_name.items():
        pq.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _make_export_files() -> pa.Table:
    files = [
        {
            "file_id": file_id,
            "market_id": 1,
            "area_id": 1,
            "folder": folder,
            "file_name": name,
            "content": content,
            "received_at": datetime(2024, 1, 1) + timedelta(days=200 * (file_id % 2)),
        }
        for file_id, (folder, name, content) in enumerate(EXPORTS)
    ]
    return pa.Table.from_pylist(files + files[:2] + files[:1])


def _make_dataset(name: str) -> pa.Table:
    rng = random.Random(name)
    rows = []
    for area in AREA_TIME_RANGES:
        for start, end in _make_intervals(name, area):
            row_count = rng.choice([1] * 30 + [0, 2, 2, 3])
            if (name, start) == ("day_ahead_prices", SKEWED_HOUR):
                row_count = 250
            rows += [_make_row(rng, name, area, start, end) for _ in range(row_count)]
    rng.shuffle(rows)
    return pa.Table.from_pylist(
        [{"row_id": 3 * n - 100} | row for n, row in enumerate(rows)]
    )


def _make_intervals(name: str, area: int) -> list[tuple[datetime, datetime]]:
    range_start, hours = AREA_TIME_RANGES[area]
    years = [datetime(year, 1, 1) for year in range(2023, 2027)]
    months = [
        datetime(year, month, 1) for year in (2023, 2024) for month in range(1, 13)
    ]
    if name == "installed_capacity":
        return list(zip(years, years[1:]))
    if name == "operator_costs":
        return list(zip(months, months[1:]))
    is_hourly = name == "day_ahead_prices" or (name, area) == ("forecast_generation", 2)
    step = timedelta(minutes=60 if is_hourly else 15)
    starts = [range_start + step * n for n in range(timedelta(hours=hours) // step)]
    if area == 3:
        starts += [start + timedelta(minutes=20) for start in starts[::17]]
    intervals = [
        (start, start + step)
        for start in starts
        if not GAP_RANGE[0] <= start < GAP_RANGE[1]
    ]
    return intervals + (
        list(zip(months, months[1:])) if name == "balancing_energy" else []
    )


def _make_row(
    rng: random.Random, name: str, area: int, start: datetime, end: datetime
) -> dict:
    def make_timestamp_cell(time: datetime) -> str | None:
        if area == 5 or rng.random() < 0.02:
            return rng.choice(BAD_TIMES)
        formatted = (
            f"{time:%b} {time.day}, {time:%Y} {time.hour % 12 or 12}:{time:%M %p}"
        )
        padded = f" {time:%b %d, %Y %I:%M %p}  ".upper()
        return rng.choice([formatted, formatted.lower(), padded, str(time)])

    def make_numeric_cell(position: int, measure: str) -> str | None:
        if area == 5 or measure == "hungary" and area < 3 or rng.random() < 0.03:
            return rng.choice(BAD_NUMBERS)
        if area == 2 and position == 0:
            return "0.10"
        if area == 3 and start.hour in (3, 4):
            return "0.00"
        signal = 40 * math.sin(start.hour / 4 + position / 5) + rng.gauss(0, 6)
        spike = 1500 if rng.random() < 0.005 or start in SPIKES else 0
        return f"{signal + spike + (0 if area == 3 else 90):,.2f}"

    return {
        "market_id": {1: 1, 2: 1, 3: rng.choice([2, 2, 3])}.get(area, area),
        "area_id": area,
        "start_date": make_timestamp_cell(start),
        "end_date": make_timestamp_cell(end),
        **{
            m: make_numeric_cell(position, m)
            for position, m in enumerate(DATASETS[name].measures)
        },
        "received_at": start + timedelta(days=rng.choice([0, 0, 0, 9, 200])),
    }
