"""Test data builders. All stations, observations and malformed lines are synthetic."""

import datetime as dt
import gzip
import math
import os
import random
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from skyledger.schemas import TABLE_SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}

FEED_START = dt.datetime(2018, 1, 1, tzinfo=dt.timezone.utc)
INVALID_DATES = [
    None,
    "",
    "UNKNOWN",
    "20150230",
    "2015-03-02",
    "201503",
    "201503021",
    "2011030 ",
]


def create_arrow_table(schema, rows):
    """Build an Arrow table for a table name or DDL schema, padding short rows with nulls."""
    fields = [field.split() for field in TABLE_SCHEMAS.get(schema, schema).split(",")]
    names = [name for name, _ in fields]
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist([dict(zip(names, row)) for row in rows], arrow_schema)


def create_df(spark, schema, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows))


def collect_sorted_rows(df):
    """Collect the rows as sorted tuples, with nulls last."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is None, v) for v in row]
    )


def write_tables(data_dir, tables):
    """Write the given tables to ``data_dir`` and return its path. Other tables are created empty."""
    for name in TABLE_SCHEMAS:
        append_table_file(data_dir, name, tables.get(name, []))
    return str(data_dir)


def append_table_file(data_dir, name, rows, days_old=0):
    """Append one Parquet file to a table, atomically because a stream may be reading it."""
    table_dir = Path(data_dir, f"{name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    temp_path = table_dir / "_draft"
    pq.write_table(create_arrow_table(name, rows), temp_path)
    backdate_file(temp_path, days_old)
    temp_path.rename(table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


def backdate_file(path, days):
    """Backdate a file's modification time to simulate a file moved in from elsewhere."""
    os.utime(path, (time.time() - days * 86400,) * 2)


def generate_dates(start_date, count):
    start = dt.datetime.strptime(start_date, "%Y%m%d")
    return [(start + dt.timedelta(days)).strftime("%Y%m%d") for days in range(count)]


def update(update_id, hours, operation, *observation):
    """Build a change feed row that arrives ``hours`` hours after ``FEED_START``."""
    return (update_id, FEED_START + dt.timedelta(hours=hours), operation, *observation)


def format_station_line(*fields):
    field_strings = [
        "" if value is None else str(value) for value in (*fields, *[None] * 9)[:9]
    ]
    return "{:<11} {:>8} {:>9} {:>6} {:<2} {:<30} {:<3} {:<3} {:<5}".format(
        *field_strings
    )


def write_source_files(source_dir):
    """Write raw source files covering three stations and two years."""
    name = 'Ōtaki, "Beach" 678901234567890'
    files = {
        "stations": [
            format_station_line(
                "NZ000000001", -41.0, 175.0, 1234.5, None, name, "GSN", None, "00123"
            ),
            format_station_line("NZ000000001", -49.0, 175.0),
            format_station_line("NZ000000002", -42.0, 175.0).rstrip(),
            format_station_line("US000000003", 60.0, -150.0, 5.0, "AK", "FAR NORTH"),
            "",
        ],
        "inventory": [
            "NZ000000001 -41.0000  175.0000 PRCP 2010 2011",
            "NZ000000001 -41.0000  175.0000 TMIN 19?? 2010",
        ],
        "countries": ["NZ New Zealand\r", "US United States\r"],
        "states": ["AK ALASKA", "HI HAWAII"],
        "daily/2010.csv.gz": [
            "NZ000000001,20100101,PRCP,10,,,A,",
            "NZ000000001,20100101,TMIN,-5,,,A,",
            "US000000003,20100101,PRCP,500,,,A,",
        ],
        "daily/2011.csv.gz": [
            "NZ000000001,20110101,TMAX,oops,,,A,0700,extra",
            "NZ000000001,20110102,PRCP,30",
            "junk",
            "  ",
        ],
    }
    (source_dir / "daily").mkdir(parents=True)
    for path, lines in files.items():
        content = "".join(f"{line}\n" for line in lines).encode()
        (source_dir / path).write_bytes(
            gzip.compress(content) if path.endswith(".gz") else content
        )
    return source_dir


def hostile_tables():
    """Generate all tables with every kind of dirty or edge-case row that the jobs must handle."""
    rng = random.Random(7)
    stations = _generate_dirty_stations(rng)
    daily = _generate_dirty_daily(rng, [row[0] for row in stations])
    inventory = [
        (station, 0.0, 0.0, element, *rng.choices([None, 1990, 2010, 2017, 2020], k=2))
        for station in [row[0] for row in stations[2:]] + ["NZ999999999"]
        for element in rng.choice(
            [
                ["PRCP", "PRCP", None],
                ["PRCP", "SNOW", "SNWD", "TMAX", "TMIN", "TAVG", "TMIN"],
                ["prcp", "PRCP"],
                [None],
                ["TMAX"] * 5,
            ]
        )
    ]
    countries = [
        ("NZ", "New Zealand"),
        ("US", "United States"),
        ("RQ", 'Rico, "the rich" [United States]'),
        ("GQ", "Guám [united states]"),
        ("AY", " Ice\nand snow "),
        ("XX", ""),
    ]
    return {
        "stations": stations,
        "daily": daily,
        "inventory": inventory,
        "countries": countries,
        "states": [("AK", "Alaska"), ("BC", "Back\\slash"), ("ZZ", "Nowhere")],
        "map_regions": [
            *[("NZ", "North"), ("NZ", "south"), ("US", "Éast"), ("AY", "Pole")],
            *[(None, "Sea"), ("QQ", "Unlisted"), ("RQ", "Rico")],
        ],
        "daily_updates": _generate_dirty_updates(rng, daily),
        "daily_lines": _generate_dirty_daily_lines(rng, daily),
        "station_lines": [(line,) for line in _generate_dirty_station_lines(stations)],
        "inventory_lines": [
            *[
                ("{:<11} {:8} {:9} {!s:<4} {!s:>4} {!s:>4}".format(*row),)
                for row in inventory
            ],
            *[
                ("",),
                ("NZ000000001",),
                ("NZ000000002  ???????           TMIN 19?? 20",),
            ],
        ],
        "country_lines": [
            ("NZ Zealand",),
            ("NZ Aotearoa",),
            ("US",),
            ("",),
            ("   Nameless",),
        ],
        "state_lines": [("AK " + "x" * 90,), ('BC Cólumbia, "B"',), ("BC",), (" ",)],
    }


def _generate_dirty_stations(rng):
    locations = [
        *[
            ("NZ", -41.0, 175.0),
            ("NZ", -41.0, 175.0),
            ("NZ", -41.0, 175.005),
            ("NZ", -41.1, 175.1),
        ],
        *[
            ("NZ", -44.0, 179.99),
            ("NZ", -44.0, -179.95),
            ("NZ", None, 170.0),
            ("NZ", -40.0, None),
        ],
        *[
            ("AY", -90.0, 0.0),
            ("AY", -90.0, 120.0),
            ("AY", -89.96, 10.0),
            ("AY", -89.96, -170.0),
        ],
        *[
            ("RQ", 0.0, 180.0),
            ("RQ", 0.0, -180.0),
            ("GQ", 90.0, 5.0),
            ("nz", -0.1, -0.1),
        ],
        *[("US", 0.0, round(0.08 * step, 2)) for step in (4, 2, 0, 1, 3, 5)],
        ("QQ", 45.0, 45.0),
    ]
    names = [
        None,
        "",
        " padded ",
        'A "quoted", name',
        "Tōkyō\\",
        "two\nlines",
        "SAME",
        "SAME",
    ]
    return [
        (
            f"{country}{index:09d}",
            latitude,
            longitude,
            rng.choice([None, -999.9, 12.5]),
            rng.choice([None, "AK", "BC", "??"]),
            names[index % len(names)],
            rng.choice([None, "GSN", "GSN", "gsn", "   "]),
            rng.choice([None, "HCN", "CRN", " HCN", ""]),
            rng.choice([None, "     ", "00123", "00123 ", "123"]),
        )
        for index, (country, latitude, longitude) in enumerate(locations)
    ]


def _generate_dirty_daily(rng, station_ids):
    winter_dates = [
        day for year in range(2012, 2017) for day in generate_dates(f"{year}1215", 35)
    ]
    monthly_dates = [
        f"{year}{month:02d}10" for year in range(2014, 2018) for month in range(1, 13)
    ]
    rows = []
    for station_index, station in enumerate(
        [*station_ids[:18], "NZ999999999", "nz000000001", None]
    ):
        for date_index, date in enumerate(
            [*winter_dates, *monthly_dates, "20160229", "18991231", *INVALID_DATES]
        ):
            base_temp = 10 * station_index + round(80 * math.sin(date_index / 6))
            values = {
                "TMIN": base_temp - rng.randint(0, 20),
                "TMAX": 300 if station_index == 3 else base_temp + rng.randint(-5, 30),
                "PRCP": rng.choice([0, 0, 0, 5, 10, 40 * station_index]),
                rng.choice(
                    ["SNOW", "SNWD", "TAVG", "tmin", "TMAX ", None]
                ): rng.randint(0, 9),
            }
            for element, value in values.items():
                [num_rows] = rng.choices([0, 1, 2], [5, 90, 5])
                rows += [
                    (station, date, element, *_generate_observation_fields(rng, value))
                    for _ in range(num_rows)
                ]
    rows += [(station_ids[0], "20170704", "TMIN", 55, None, None, "A", None)] * (
        len(rows) // 2
    )
    rows.append((station_ids[-1], "19600101", "PRCP", None))
    rng.shuffle(rows)
    return rows


def _generate_observation_fields(rng, value):
    """Return an observation's value (occasionally corrupted), flags and time."""
    [reading] = rng.choices([value, value + 0.5, None, -9999], [960, 25, 14, 1])
    [quality_flag] = rng.choices([None, "X"], [97, 3])
    return (
        reading,
        None,
        quality_flag,
        rng.choice([None, "A", "B"]),
        rng.choice([None, "0700"]),
    )


def _generate_dirty_updates(rng, daily):
    keys = [row[:3] for row in rng.sample(daily, 60)]
    keys += [
        (station, date, element)
        for station in ("NZ000000000", "US000000016", "u")
        for date in generate_dates("20171229", 8)
        for element in ("TMIN", "TMAX", "PRCP")
    ]
    updates = []
    for update_id in range(300):
        operation = rng.choices(["upsert", "delete"], [4, 1])[0]
        value = [rng.choice([None, 1, 20, 300])] if operation == "upsert" else []
        updates.append(
            update(
                update_id, 12 * rng.randrange(16), operation, *rng.choice(keys), *value
            )
        )
    updates += updates[::7]
    rng.shuffle(updates)
    return updates


def _generate_dirty_daily_lines(rng, daily):
    lines = [
        ",".join("" if v is None else str(v) for v in row)
        for row in rng.sample(daily, 900)
    ]
    prefix = "NZ000000001,20170101,PRCP"
    edge_case_values = ("NaN", "Infinity", "1d", "n/a", "+5", ".5", " 7")
    lines += [f"{prefix},{value},,,," for value in edge_case_values]
    lines += [
        "",
        "   ",
        "\t",
        "#note",
        ",,,,,,,",
        prefix,
        f"{prefix},1,,,,,extra",
        "," * 30_000,
    ]
    file_names = ["2009.csv.gz", "2010.csv.gz", "2013.csv.gz", "2016.csv.gz"]
    return [(rng.choice(file_names), line) for line in lines]


def _generate_dirty_station_lines(stations):
    lines = [
        format_station_line(*row) for row in stations[:-3] if "\n" not in (row[5] or "")
    ]
    return [
        *lines,
        lines[0] + " text past the last field",
        lines[1][:17],
        format_station_line(*stations[-2][:5], "RENAMED"),
        format_station_line("NZ888888888", "-39.5", "NaN", "1d", None, "Ünïcödé 𝒳"),
        format_station_line("NZ777777777", -38.0, 176.0),
        format_station_line("NZ777777777", -38.5, 176.0),
        *["", "     ", format_station_line(None, 1.0, 2.0)],
    ]
