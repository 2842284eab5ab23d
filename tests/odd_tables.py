"""Generate a small dataset of edge-case rows. All data, including the corrupted text, is synthetic."""

import random
from datetime import date, datetime, timedelta
from pathlib import Path

from cowatch.sources.tables import TABLE_SCHEMAS
from tests.support import write_parquet

NAN, INFINITY = float("nan"), float("inf")
LARGEST, SMALLEST = 2**63 - 1, -(2**63)
HIT, GUEST = 7, 1
ITEM_CLUSTERS = [
    [*range(10, 28), LARGEST],
    [*range(100, 116), -5, 0, SMALLEST],
    list(range(1000, 1014)),
]
ITEMS = [HIT, *(item for cluster in ITEM_CLUSTERS for item in cluster)]
RATING_VALUES = [1.0, 2.0, 2.5, 3.0, 3.0, 4.0, 4.0, 4.5, 5.0] * 3 + [
    0.0,
    -2.0,
    10.0,
    None,
    NAN,
    INFINITY,
]

ERASURE_REQUESTS = [
    *(
        (user, date(2024, 12, day))
        for user, day in [(2, 1), (GUEST, 30), (GUEST, 31), (None, 29), (999999, 29)]
    ),
    *((200, date(2024, 12, 31)), (200, date(2024, 12, 31)), (201, date(2025, 3, 1))),
]
STORED_SCORES = [
    *[
        (None, 10, 1.0),
        (999999, 10, 1.0),
        (200, None, 1.0),
        (200, 10, 2.0),
        (201, 10, NAN),
        (202, 10, INFINITY),
    ],
    *[(203, 10, None), (204, 10, 1.0), (204, 10, 1.0), (205, 10, -77.0)],
]
EDGE_CASE_RATING_LINES = [
    *(
        "",
        " \t",
        ",,,",
        "user,movie,rating",
        "5",
        "5,10",
        "5,10,",
        "5,,3",
        ",10,3",
        "5;10;3",
        "5,10,3,,",
        "5,10,3,x",
    ),
    *(
        " 5 , 011 , 3.5 ",
        "\t+5,-5,-1.\x1f",
        "5,\t12,3",
        "5,12,.5",
        "5,13,1.0E1",
        "5,14,1e999",
        "5,14,NaN",
        "5,14,3d",
    ),
    *(
        "5,14,0x1p3",
        "5,14.0,3",
        "5,tv7,3",
        "5,TV7,3",
        "5,07,3",
        "5,7,4",
        f"5,{LARGEST + 1},3",
        "u5,10,3,4",
        "٥,10,3",
    ),
    *("5,10,3 ", "5,10,,4", "5,1_0,3", "5,10,3, ,"),
]
EDGE_CASE_LOG_LINES = [
    "",
    "5",
    " 5 10",
    "5 10 ",
    "5\t \x0b011\x0cx",
    "5,10",
    "- 10",
    "5 10.0",
    "5\xa010 3",
    "5 10x",
]
EDGE_CASE_HISTORY_LINES = [
    "",
    "12",
    " 13\t5",
    "10\tgood",
    "10\tNaN",
    "011  2.5 more",
    "100\t0",
    "101\t-3",
    "999999\t4",
]
EDGE_CASE_TITLE_LINES = [
    *(
        b"",
        b"12",
        b"12||",
        b"13||x",
        b"#14|Hash",
        b" 14|Padded",
        b"015|Caf\xe9|x",
        b"16|Cut \xe2\x82|x",
    ),
    *(
        b"17|\xff\xfe \xc3\xa9 ",
        b'18| "Quoted", too |x',
        b"19|Stray|pipe|x",
        "20|é 映画".encode(),
    ),
]
EDGE_CASE_STAGE_LINES = {
    "profiles": [
        *("", "9\t", "9\t,,", "x\t10:1,,11,010:a:b,", " 9\t10:1\t"),
        *("9\t10:1\t2", "9\t10:1,?:3", "9\t10:1, 11:2"),
    ],
    "counts": [
        *("", "10:11", "10 11\t2", "10:11\t2\t1", "10:11\t2.0"),
        *(" 10:11\t9\t", f"12:13\t{2**40}", "3:4\t0", "5:6\t-2"),
    ],
    "weights": [
        *("", "10\t11", "10\t11 0.5", "10\t11=NaN", "10\t11=0.5?"),
        *(" 3\t3=1.0000005\t", "4\t5=1", "10\t12=9.5E-4"),
    ],
    "contributions": [
        "",
        "1,2",
        "1 2\t3",
        "1,2\tInfinity",
        "1,2\t1\t1",
        "1,2,3\t1",
        " 01,2\t-1.5\t",
        "1,2\t1.5",
    ],
}


def _generate_events(rng: random.Random) -> list[tuple[int | None, int | None]]:
    """Return (user, item) pairs with item clusters, a hot item, a shared account, duplicates, disconnected components and nulls."""
    pairs = []
    for user in [*range(2, 90), -1, LARGEST]:
        cluster = ITEM_CLUSTERS[user % len(ITEM_CLUSTERS)]
        weights = [1 / (rank + 1) for rank in range(len(cluster))]
        pairs += [
            (user, item)
            for item in rng.choices(cluster, weights, k=rng.choice([1, 2, 8, 16, 30]))
        ]
        pairs += [(user, HIT)] * rng.choice([0, 1, 1, 3])
    pairs += [(GUEST, item) for item in rng.choices(ITEMS[::2], k=len(pairs) // 2)]
    pairs += [
        (user, item) for user in range(200, 222) for item in (HIT, 10, 11, 12, 13)
    ]
    pairs += [
        (300 + edge, 5000 + edge + endpoint) for edge in range(6) for endpoint in (0, 1)
    ]
    pairs += [
        (400, 6000),
        (None, 10),
        (2, None),
        (401, None),
        (None, 7000),
        (None, None),
    ]
    rng.shuffle(pairs)
    return pairs


def _random_timestamp(rng: random.Random) -> datetime | None:
    """Return a timestamp near a DST transition or a week, month or year boundary, often exactly one session gap from another."""
    start_times = [
        (2023, 12, 31, 23),
        (2024, 3, 10, 1),
        (2024, 7, 3, 23),
        (2024, 9, 30, 23),
        (2024, 11, 30, 23),
    ]
    start = datetime(*rng.choice([*start_times, (2024, 12, 29, 23)]))
    timestamp = start + timedelta(
        minutes=15 * rng.randrange(12), microseconds=rng.choice([0, 0, 1])
    )
    return None if rng.random() < 0.04 else timestamp


def _number_and_shuffle(rows: list[tuple], rng: random.Random) -> list[tuple]:
    """Prepend non-consecutive sequence numbers to the rows and return them in random order."""
    rows = [(3 * i + 1, *row) for i, row in enumerate(rows)]
    return rng.sample(rows, len(rows))


def generate_tables() -> dict[str, list[tuple]]:
    rng = random.Random(1)
    interactions = []
    for pair in _generate_events(rng):
        timestamp = _random_timestamp(rng)
        log_date = (
            timestamp.date() + timedelta(days=rng.choice([0, 0, 0, 1]))
            if timestamp
            else date(2024, 12, 31)
        )
        interactions += [(*pair, timestamp, log_date)] * rng.choice([1] * 9 + [2])
    interactions.append((None, 10, datetime(2025, 6, 1), date(2025, 6, 1)))

    histories = [
        (-9, item, rng.choice(RATING_VALUES)) for item in rng.choices(ITEMS, k=20)
    ]
    histories += [
        (user, rng.choice(ITEMS), rng.choice(RATING_VALUES))
        for user in rng.choices(range(2, 20), k=70)
    ]
    histories += [
        (30, None, 3.0),
        (31, 999999, 5.0),
        (32, HIT, -1.0),
        (33, 10, None),
        (34, 6000, 5.0),
        (35, 5002, 4.0),
    ]
    histories += [(36, item, -1.0) for item in [*ITEMS[5:], 5001, 5004]]
    histories += [(37, item, 1.0) for item in [*ITEMS, *range(5000, 5007), 6000]]
    histories += [(38, 5000, 2.0), (38, 5002, -2.0), (39, 10, 5.0), (39, 10, NAN)]

    movies = [(item, f"Title {item}") for item in ITEMS[:-3]]
    movies += [
        (10, None),
        (11, ""),
        (12, " "),
        (13, 'New, "corrected"'),
        (None, "Lost"),
        (8000, "Unwatched"),
    ]
    movies += [
        (100, " TITLE 14\t"),
        (15, "title 14"),
        (3, "Title 7"),
        (9000, "Title 19"),
    ]
    movies += [(16, "É"), (17, "é"), (18, " ")]

    users = [None, 999999, GUEST, GUEST, GUEST, 300, 400, 401, *range(2, 20)]
    requests = [
        (rng.choice(users), rng.choice([*ITEMS, None, 5001, 999999]))
        for _ in range(250)
    ]

    def to_line_rows(lines: list) -> list[tuple]:
        return _number_and_shuffle([(line,) for line in lines], rng)

    matrix_entries = [
        (rng.choice(ITEMS[:12]), rng.choice(ITEMS[:12]), rng.randint(1, 9))
        for _ in range(150)
    ]
    lines_by_stage = {
        "profiles": [
            f"{n}\t,{row}:4.0,{column}:3,{row}:1" for row, column, n in matrix_entries
        ],
        "counts": [f"{row}:{column}\t{n}" for row, column, n in matrix_entries]
        + ["20:21\t3", "21:20\t3", "20:20\t1"],
        "weights": [f"{column}\t{row}={n / 64}" for row, column, n in matrix_entries],
        "contributions": [
            f"{row},{column}\t{n / 7}" for row, column, n in matrix_entries
        ],
    }
    stage_lines = [
        (line, stage)
        for stage, valid_lines in lines_by_stage.items()
        for line in valid_lines + EDGE_CASE_STAGE_LINES[stage]
    ]
    rating_lines = [
        f"{user},{item},{rng.choice(RATING_VALUES)}"
        for user, item in _generate_events(rng)[:400]
    ]
    return {
        "interactions": interactions,
        "ratings": _number_and_shuffle(
            [
                (*pair, rng.choice(RATING_VALUES), _random_timestamp(rng))
                for pair in _generate_events(rng)
            ],
            rng,
        ),
        "histories": _number_and_shuffle(histories, rng),
        "movies": _number_and_shuffle(movies, rng),
        "score_requests": [*requests, (500, None)],
        "erasure_requests": ERASURE_REQUESTS,
        "stored_scores": STORED_SCORES,
        "rating_lines": to_line_rows(rating_lines + EDGE_CASE_RATING_LINES),
        "log_lines": to_line_rows(
            [f"{user}\t{item} 3 0" for user, item in _generate_events(rng)]
            + EDGE_CASE_LOG_LINES
        ),
        "history_lines": to_line_rows(
            ["10\t1", f"{HIT}\t4", "10\t5", *EDGE_CASE_HISTORY_LINES]
        ),
        "title_lines": to_line_rows(
            [f"{item}|Title {item}|x||0".encode() for item in ITEMS[:-3]]
            + EDGE_CASE_TITLE_LINES
        ),
        "stage_lines": _number_and_shuffle(stage_lines, rng),
    }


def write_data_dir(data_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write every table to the data directory as Parquet. Tables missing from `rows_by_table` are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_schema = {**schema, "line": "binary"} if name == "title_lines" else schema
        write_parquet(
            data_dir / f"{name}.parquet", write_schema, rows_by_table.get(name, [])
        )
    return str(data_dir)
