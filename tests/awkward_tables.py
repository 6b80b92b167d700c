"""Small input tables consisting mostly of edge cases. All data, including the malformed text, is synthetic."""

import math
import random
from datetime import datetime, timedelta

from farehouse.schema import (
    DOUBLE_COLUMNS,
    DROPOFF_COLUMNS,
    INT_COLUMNS,
    PICKUP_COLUMNS,
    SOURCE_COLUMN_NAMES,
    TIMESTAMP_COLUMNS,
    TRIP_COLUMNS,
)
from farehouse.star import DIMENSIONS
from tests.support import HEADER, DEFAULT_TRIP

CLOCKS_FORWARD = datetime(2024, 3, 10, 2, 30)
CLOCKS_BACK = datetime(2023, 11, 5, 1, 30)
SAMPLE_TIMESTAMPS = [
    None,
    CLOCKS_BACK,
    CLOCKS_BACK + timedelta(hours=1),
    CLOCKS_FORWARD,
    CLOCKS_FORWARD + timedelta(microseconds=1),
    CLOCKS_FORWARD + timedelta(minutes=30),
    CLOCKS_FORWARD + timedelta(hours=1, microseconds=1),
    CLOCKS_FORWARD - timedelta(hours=1, milliseconds=880),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 2, 29, 12),
    datetime(2024, 3, 3, 2, 30),
    datetime(2037, 6, 15),
]
MISSING_VALUES = [None, math.nan]
SAMPLE_VALUES = {
    **dict.fromkeys(INT_COLUMNS, [-1, 0, 1, 2, 2, 4, 6, 7, 2**31 - 1]),
    **dict.fromkeys(
        DOUBLE_COLUMNS,
        [
            *MISSING_VALUES,
            -0.0,
            0.0,
            0.005,
            0.125,
            -0.125,
            1.005,
            2.675,
            13.3,
            -13.3,
            52.0,
            1e7,
        ],
    ),
    **dict.fromkeys(TIMESTAMP_COLUMNS, SAMPLE_TIMESTAMPS),
    **dict.fromkeys(
        (PICKUP_COLUMNS[0], DROPOFF_COLUMNS[0]),
        [
            *MISSING_VALUES,
            -0.0,
            0.0,
            40.751,
            40.753,
            40.7555,
            -0.001,
            90.0,
            408.5,
            math.inf,
        ],
    ),
    **dict.fromkeys(
        (PICKUP_COLUMNS[1], DROPOFF_COLUMNS[1]),
        [*MISSING_VALUES, -0.0, 0.0, -73.981, -73.983, 40.75, -180.0, -181.0],
    ),
    "trip_distance": [
        *MISSING_VALUES,
        -0.0,
        0.0,
        -1.5,
        1e-9,
        1.0,
        1.0000001,
        2.0,
        5.0,
        10.0,
        883.8,
    ],
    "tip_amount": [*MISSING_VALUES, 0.0, 1.5, -2.0, math.inf],
    "store_and_fwd_flag": [
        None,
        "",
        "Y",
        "n",
        "N ",
        " ",
        "NA",
        "Ñ道🚕",
        'a,"b"',
        "back\\slash\\",
        "#",
        "x" * 5000,
    ],
}
SAMPLE_RAW_VALUES = {
    **dict.fromkeys(
        INT_COLUMNS,
        [
            "1.0",
            " 2 ",
            "+1",
            "1e0",
            "-0",
            "1.5",
            "two",
            "2147483648",
            "-2147483648",
            "nan",
            None,
        ],
    ),
    **dict.fromkeys(
        DOUBLE_COLUMNS,
        [
            ".50",
            "1.",
            "-7.4E+01",
            "-0.0",
            "1e999",
            "Infinity",
            "1d",
            "0x1p3",
            "١",
            "$12.5",
            " 3.2 miles ",
            "$1 miles",
            "NULL",
            " NA",
        ],
    ),
    **dict.fromkeys(
        TIMESTAMP_COLUMNS,
        [
            "2024-01-01T00:10:00",
            " 2024-01-01 00:10:00.000 ",
            "2024-01-01 00:10:00.1234567",
            "2024-01-01 00:10:00Z",
            "2024-01-01 24:00:00",
            "2024-02-30 00:00:00",
            "0000-01-01 00:00:00",
            "2024-01-01",
            "03/10/2024 02:30:00",
            "13/10/2024 02:30:00",
            "N/A",
        ],
    ),
    "store_and_fwd_flag": ["None", "none", "y"],
}
FILE_HEADERS = {
    "plain.csv": HEADER,
    "reversed.csv": ",".join(reversed(SOURCE_COLUMN_NAMES.values())),
    "quoted with note.csv": "\N{BYTE ORDER MARK}"
    + ",".join(f'"{name}"' for name in [*SOURCE_COLUMN_NAMES.values(), 'a ""b"", c']),
    "_drifted [1]+50%.csv": HEADER.replace("extra,", "note,").replace("mta_tax", "note")
    + ",VendorID",
    "miscased:道.csv": HEADER.replace("RatecodeID", "RateCodeID"),
    "no_header.csv": None,
    ".csv": HEADER,
    "year=2024/nested.csv": HEADER,
    "../outside.csv": HEADER,
    "SHOUTED.CSV": HEADER,
}
MALFORMED_LINES = [
    "",
    "   ",
    "\t",
    "1,2024-01-01",
    '1,"unclosed',
    '1,st"ray',
    '"1"x,2',
    '""',
    "," * 18,
    "," * 40,
]


def _mutate_row(
    rng: random.Random, row: dict, choices: dict, max_mutations: int
) -> dict:
    return row | {
        name: rng.choice(choices[name])
        for name in rng.sample(TRIP_COLUMNS, rng.randint(0, max_mutations))
    }


def _to_csv_line(raw_row: dict, header: str | None) -> str:
    values_by_source_name = {
        SOURCE_COLUMN_NAMES[name]: value or "" for name, value in raw_row.items()
    }
    names = [
        name.strip('"\N{BYTE ORDER MARK}') for name in (header or HEADER).split(",")
    ][:20]
    fields = [values_by_source_name.get(name, "a note") for name in names]
    return ",".join(
        '"' + field.replace('"', '""') + '"' if {",", '"'} & set(field) else field
        for field in fields
    )


def _generate_legacy_star(
    rng: random.Random, silver_rows: list[dict]
) -> dict[str, list[dict]]:
    """Build a star schema from a subset of the trips, with missing, duplicated and overwritten keys and facts."""
    trips = [
        *silver_rows[100:],
        *(_mutate_row(rng, trip, SAMPLE_VALUES, 2) for trip in silver_rows[90:120]),
    ]
    trips += [silver_rows[0] | {"trip_id": trip_id} for trip_id in ("unknown", None)]
    tables = {
        "stored_fact_table": [dict(trip) for trip in trips],
        "stored_code_dims": [{"table_name": "other_dim"}],
    }
    for dimension in DIMENSIONS:
        surrogate_keys, members = {}, []
        for fact in tables["stored_fact_table"]:
            natural_key = repr([fact[name] for name in dimension.natural])
            if natural_key not in surrogate_keys or rng.random() < 0.02:
                surrogate_keys[natural_key] = rng.randrange(-99, 20_000)
                members += [
                    fact | {dimension.key: surrogate_keys[natural_key]}
                ] * rng.choice([0, *[1] * 20, 2])
            fact[dimension.key] = (
                surrogate_keys[natural_key] if rng.random() < 0.99 else None
            )
        members += [
            rng.choice(trips) | {dimension.key: key}
            for key in (None, rng.choice([*surrogate_keys.values()]))
        ]
        if dimension.natural[0] in INT_COLUMNS:
            code_rows = (
                {"member_id": row[dimension.key], "code": row[dimension.natural[0]]}
                for row in members
            )
            tables["stored_code_dims"] += [
                row | {"table_name": dimension.table, "label": "wrong"}
                for row in code_rows
            ]
        else:
            tables[f"stored_{dimension.table}"] = members
    return {
        name: [row | {"row_id": row_id} for row_id, row in enumerate(rows)]
        for name, rows in tables.items()
    }


def generate_edge_case_rows(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    start = DEFAULT_TRIP["pickup_datetime"]
    trips = [
        *(_mutate_row(rng, DEFAULT_TRIP, SAMPLE_VALUES, 8) for _ in range(200)),
        *[DEFAULT_TRIP] * 60,
        *[DEFAULT_TRIP | {"total_amount": -13.3}] * 25,
        *(
            DEFAULT_TRIP | {"pickup_datetime": start + timedelta(minutes=step)}
            for step in range(30)
        ),
        *(
            DEFAULT_TRIP | {"payment_type": 3, "total_amount": amount}
            for amount in (0.1, 0.2, -0.3)
        ),
    ]

    def generate_raw_row() -> dict:
        typed_row = _mutate_row(rng, rng.choice(trips), SAMPLE_VALUES, 1)
        return _mutate_row(
            rng,
            {
                name: None if value is None else str(value)
                for name, value in typed_row.items()
            },
            SAMPLE_RAW_VALUES,
            1,
        )

    def assign_ids(rows: list[dict], prefix: str, batch_ids: list[int]) -> list[dict]:
        return [
            row
            | {
                "trip_id": f"{rng.choice('aZé')}{prefix}{n}",
                "batch_id": rng.choice(batch_ids),
            }
            for n, row in enumerate(rows)
        ]

    def generate_key_rows(
        key_col: str, natural_key_cols: tuple[str, ...]
    ) -> list[dict]:
        sampled_trips = [
            _mutate_row(rng, rng.choice(trips), SAMPLE_VALUES, 4) for _ in range(80)
        ]
        return [
            {key_col: f"{rng.choice('aZé')}{n}"}
            | {name: trip[name] for name in natural_key_cols}
            for n, trip in enumerate(sampled_trips)
        ]

    silver_rows = assign_ids(trips, "s", [1, 2, 4, 7])
    valid_raw_rows = [
        {name: str(value) for name, value in (DEFAULT_TRIP | {"extra": n % 5}).items()}
        for n in range(12)
    ]
    rewritten_ids = (
        [silver_rows[0]["trip_id"]] * 20
        + [row["trip_id"] for row in silver_rows[:30]]
        + ["new", "NEW", "new "]
    )
    writes = [
        rng.choice(trips)
        | {
            "write_id": n,
            "trip_id": rng.choice(rewritten_ids),
            "written_at": rng.choice(SAMPLE_TIMESTAMPS[1:]),
        }
        for n in range(120)
    ]
    files = FILE_HEADERS | {"empty.csv": None, "only_header.csv": HEADER}
    lines = [
        {"file_id": file_id, "line_no": 1000 * n - 5, "line_text": line}
        for file_id, header in [*enumerate(FILE_HEADERS.values()), (99, HEADER)]
        for n, line in enumerate(
            [
                *(_to_csv_line(generate_raw_row(), header) for _ in range(40)),
                header or "",
                *MALFORMED_LINES * 2,
            ]
        )
    ]
    # The response bodies and the values in them are synthetic.
    response_bodies = [
        None,
        "",
        "null",
        "{}",
        "[]",
        '"text"',
        '[{"total_trips": "1"}]',
        '{"total_trips": "1"} trailing',
        '{"total_trips": "1"},{"total_trips": "2"}',
        '{"total_trips": "1"}]',
        '{"total_trips": "1,2',
        "{'total_trips': '1'}",
        "<html>502</html>",
        '\n {"avg_distance": "2.50 miles",\n "total_revenue": "$1,234.50", "total_trips": "1,234"}\n',
        '{"more": {"total_trips": "9", "list": [1]}, "total_trips": "2"}',
        '{"avg_distance": "nan miles", "total_revenue": "$-5.00", "total_trips": "-3"}',
        '{"avg_distance": null, "total_revenue": "$-.--", "total_trips": "1.0", "Total_Trips": "9"}',
        '{"avg_distance": "1.2.3", "total_revenue": "12.00\\u00a0USD", "total_trips": "99,999,999,999,999,999,999"}',
        '{"avg_distance": ".5", "total_revenue": 12345678.5, "total_trips": 7}',
    ]
    log_entries = [
        (1, "bronze"),
        (1, "silver"),
        (1, "silver"),
        (2, "bronze"),
        (2, "bronze"),
        (2, "Silver"),
        (4, "silver"),
        (12, "silver"),
    ]
    gold_runs = [(0, -40), (2, -20), (1, -10), (1, 5), (4, 55), (4, 55), (7, 70)]
    return {
        "silver_trips": silver_rows,
        "bronze_trips": assign_ids(
            [generate_raw_row() for _ in range(300)], "b", [1, 2, 4, 9]
        )
        + assign_ids(valid_raw_rows, "c", [3, 10, 11]),
        "trip_rewrites": writes + writes[::7],
        "pickup_keys": generate_key_rows("pickup_loc_id", PICKUP_COLUMNS),
        "dropoff_keys": generate_key_rows("dropoff_loc_id", DROPOFF_COLUMNS),
        "datetime_keys": generate_key_rows("datetime_id", TIMESTAMP_COLUMNS),
        "landing_files": [
            {
                "file_id": file_id,
                "file_path": path,
                "delivery": 5 * (file_id % 2),
                "header_line": header,
            }
            for file_id, (path, header) in enumerate(files.items())
        ],
        "landing_lines": lines,
        "run_log": [
            {
                "batch_id": batch_id,
                "stage": stage,
                "finished_at": CLOCKS_FORWARD + timedelta(hours=192, minutes=10 * n),
            }
            for n, (batch_id, stage) in enumerate(log_entries)
        ]
        + [
            {
                "batch_id": batch_id,
                "stage": "gold",
                "finished_at": start + timedelta(days),
            }
            for batch_id, days in gold_runs
        ],
        "kpi_responses": [
            {"response_id": n, "fetched_at": start, "body": body}
            for n, body in enumerate(response_bodies)
        ],
        **_generate_legacy_star(rng, silver_rows),
    }
