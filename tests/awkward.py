"""Generators for small edge-case tables with many nulls, ties, duplicates and boundary values.

All data is synthetic, including the deliberately malformed text lines.
"""

from __future__ import annotations

from datetime import date, datetime, time, timedelta
from random import Random

from ratechart.spec import DEFAULT_SPEC, ESTIMATE, KNOWN_MEASURES, REGISTER
from tests.building import month_end

_UNITS = [f"U{number}" for number in range(14)]
_ODD_CODES = [
    "u1",
    "U2 ",
    " U3",
    "U4\t",
    "U5\xa0",
    "",
    " ",
    "M1",
    "ALL",
    "é1",
    "É1",
    None,
]
_NAMES = [
    "Plain",
    "",
    " pad ",
    'a "quoted", name',
    "two\nlines",
    "cr\r\nlf",
    "back\\",
    "Ål",
    None,
]
_ODD_DATES = [
    date(2020, 3, 1),
    date(2020, 2, 15),
    date(2020, 3, 2),
    date(2021, 6, 15),
    None,
]
_ODD_VALUES = [None, 0, 0, -1, 1, 100, "0.0001", 5000]
_MONTHS = 75

# Time gaps at and just above the jobs' thresholds.
_TIME_GAPS = [
    base + timedelta(microseconds=offset)
    for base in (
        timedelta(0),
        timedelta(minutes=30),
        timedelta(hours=24),
        timedelta(days=90),
    )
    for offset in (0, 0, 1)
]


def generate_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    rng = Random(seed)
    feed = _random_feed(rng)
    migration_date = date(2022, 10, 1)
    is_legacy = [
        (row[4] is None or row[4] < migration_date) != (rng.random() < 0.04)
        for row in feed
    ]
    tables = {
        "feed_legacy": [row for row, legacy in zip(feed, is_legacy) if legacy],
        "feed_current": [row for row, legacy in zip(feed, is_legacy) if not legacy],
        "org_hierarchy": _random_hierarchy(rng),
        "code_crosswalk": [(code, code) for code in _UNITS[:11]]
        + [(_random_code(rng), _random_code(rng)) for _ in range(8)],
        "org_successions": _random_successions(rng),
        "feed_corrections": _corrections(rng, feed),
        "chart_breaks": [
            (_random_code(rng), _random_date(rng, odd=0.3)) for _ in range(30)
        ],
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
    tables |= {"feed_file_lines": _random_file_lines(rng)} | _random_order_tables(rng)
    new_mappings = [(_random_code(rng), _random_code(rng)) for _ in range(4)]
    return tables | {
        "code_crosswalk_next": tables["code_crosswalk"][2:] + new_mappings,
        "org_hierarchy_next": tables["org_hierarchy"][4:] + _random_hierarchy(rng)[:6],
    }


def _random_code(rng: Random) -> str | None:
    return rng.choice(_UNITS + _ODD_CODES)


def _random_date(rng: Random, odd: float) -> date | None:
    if rng.random() < odd:
        return rng.choice(_ODD_DATES)
    return month_end(rng.randrange(_MONTHS))


def _random_feed(rng: Random) -> list[tuple]:
    rows = []

    def add_report(
        org_type: str | None, code: str | None, day: date | None, values: dict
    ) -> None:
        lag = timedelta(days=rng.choice([-1, 10, 15, 16, 30, 31, 90, 365, 366]))
        arrival_time = (
            datetime.combine(day or date(2021, 1, 1), time(rng.choice([0, 2, 23])))
            + lag
        )
        for measure, value in values.items():
            for _ in range(rng.choice([0] + 14 * [1] + [2, 3, 5])):
                reported_value = (
                    rng.choice(_ODD_VALUES) if rng.random() < 0.04 else value
                )
                loaded_at = (
                    None
                    if rng.random() < 0.03
                    else arrival_time + rng.choice(_TIME_GAPS)
                )
                rows.append((org_type, code, measure, reported_value, day, loaded_at))

    # Some units have a constant rate: 0, 1, above 1 or mid-range.
    rates = [0, 1, 1.3, 0.5] + [None] * (len(_UNITS) - 4)
    rng.shuffle(rates)
    for code, fixed_rate in zip(_UNITS, rates):
        size = rng.choice([4, 100, 3000])
        for month in range(_MONTHS):
            org_type = "CCG" if month < 57 else "SUB_ICB_LOC"
            if fixed_rate is not None:
                for measure, value in (
                    (ESTIMATE, size),
                    (REGISTER, round(size * fixed_rate)),
                ):
                    rows.append(
                        (org_type, code, measure, value, month_end(month), None)
                    )
                continue
            rate = (0.7 if month < 26 else 0.5 + month / 400) + rng.gauss(0, 0.02)
            extra_values = {
                name: rng.randrange(size * 3) for name in KNOWN_MEASURES[2:]
            }
            rate_values = {ESTIMATE: size, REGISTER: round(size * rate)}
            add_report(
                org_type,
                code,
                month_end(month),
                rate_values | (extra_values if month % 3 == 2 else {}),
            )
    for month in range(_MONTHS):
        for org_type, code in (
            ("STP", "M1"),
            ("REGION", "T1"),
            (DEFAULT_SPEC.total_type, "U1"),
        ):
            add_report(
                org_type,
                code,
                month_end(month),
                {ESTIMATE: 9000, REGISTER: 6000 + month},
            )
    for _ in range(250):
        org_type = rng.choice([*DEFAULT_SPEC.org_types, "CCG", "CCG", "ccg", " ", None])
        measures = rng.sample(
            [ESTIMATE, REGISTER, ESTIMATE, REGISTER, "OTHER", "", None], 3
        )
        values = {measure: rng.choice(_ODD_VALUES) for measure in measures}
        add_report(
            org_type,
            rng.choice(_UNITS[:6] + _ODD_CODES),
            _random_date(rng, odd=0.4),
            values,
        )
    return rows


def _random_hierarchy(rng: Random) -> list[tuple]:
    def make_org_fields(code: str | None) -> tuple:
        board = rng.choice(["M1", "M1", "M2", "M3", "U1", None])
        region = rng.choice(["T1", "T1", "T2", None])
        names = rng.choices(_NAMES, k=2)
        return (
            code,
            names[0],
            board,
            names[1],
            region,
            rng.choice(["North", "North", None]),
        )

    rows = [
        (*make_org_fields(code), DEFAULT_SPEC.unit_kind, "2019-01-31", None)
        for code in _UNITS[:12]
    ]
    dates = [
        date(2019, 1, 28) + timedelta(offset)
        for offset in (0, 1, 2, 3, 4, 5, 31, 32, 400)
    ]
    for _ in range(25):
        attributes = (
            *make_org_fields(_random_code(rng)),
            rng.choice([DEFAULT_SPEC.unit_kind] * 4 + [None]),
        )
        for _ in range(rng.randint(1, 5)):
            start = rng.choice([*dates, date(2010, 1, 1), None])
            rows.append(
                (*attributes, start, rng.choice([*dates, date(9999, 12, 31), None]))
            )
    return rows


def _random_successions(rng: Random) -> list[tuple]:
    codes = _UNITS + _ODD_CODES + [f"X{number}" for number in range(12)]
    dates = [
        month_end(5),
        month_end(5),
        month_end(30),
        date(2021, 4, 1),
        date(2030, 1, 1),
        None,
    ]
    shares = [1, 1, "0.25", "0.5", 0, -1, None]
    rows = [
        (*rng.choices(codes, k=2), rng.choice(dates), rng.choice(shares))
        for _ in range(40)
    ]
    cycle = [("R1", "R2"), ("R2", "R3"), ("R3", "R1"), ("U13", "R1")]
    chain = [("U12", "C0"), *((f"C{i}", f"C{i + 1}") for i in range(12))]
    return rows + [
        (*edge, month_end(10 + i), 1) for i, edge in enumerate(cycle + chain)
    ]


def _corrections(rng: Random, feed: list[tuple]) -> list[tuple]:
    # Sessions start just before a quarter boundary or a daylight saving time transition.
    session_starts = [
        datetime(2022, 9, 30, 23),
        datetime(2021, 12, 31, 23, 30),
        datetime(2021, 3, 14, 1, 45),
    ]
    gaps = [*_TIME_GAPS[:6], timedelta(minutes=10)]
    rows = []
    for org_type, code, measure, _, day, _ in rng.sample(feed, 80):
        issued_at = rng.choice(session_starts) + timedelta(days=rng.choice([0, 0, 40]))
        day = day if rng.random() < 0.8 else _random_date(rng, odd=0.3)
        for _ in range(rng.randint(1, 5)):
            issued_at += rng.choice(gaps)
            change_type = rng.choice(["UPSERT"] * 4 + ["DELETE"] * 3 + ["upsert", None])
            cell = (org_type, code, rng.choice([measure, ESTIMATE, REGISTER]))
            rows.append((issued_at, change_type, *cell, rng.choice(_ODD_VALUES), day))
    rng.shuffle(rows)
    return [(correction_id, *row) for correction_id, row in enumerate(rows)]


def _random_file_lines(rng: Random) -> list[tuple]:
    field_values = {
        "org_type": ["CCG", "CCG", "ccg", '" CCG "', " ICB", ""],
        "org_code": ["U1", "u2", '"U,3"', '"U""4"', "\tU5", 'U"6', '""', "U7\r"],
        "measure": [ESTIMATE, REGISTER, REGISTER, "other", '" "', ' "X"'],
        "measure_value": [
            "1",
            "-2.5",
            "",
            "*",
            '"3"',
            14 * "9" + ".9999",
            "1.",
            "1e3",
            "0.00001",
        ],
        "snapshot_date": [
            "2024-04-30",
            "31/05/2024",
            "2024-02-29",
            "2023-02-29",
            "2024-4-30",
            "",
        ],
        "remark": ["", "plain", '"a, ""b"""', '"cut off', "naïve "],
    }
    rows = []
    for file_id in range(24):
        columns = rng.sample(list(field_values), rng.choice([5, 6, 6, 6, 6]))
        columns += rng.choice([[], [], [], ["remark"], ["measure"]])
        format_header = rng.choice([str.lower, str.upper, '"{}"'.format, " {} ".format])
        lines = [rng.choice(["", "\ufeff"]) + ",".join(map(format_header, columns))]
        lines += [
            ",".join(rng.choice(field_values[name]) for name in columns)
            for _ in range(40)
        ]
        lines += [
            "",
            " ",
            ",",
            lines[0],
            lines[1] + ",extra",
            lines[2].replace(",", ";"),
        ]
        line_ending, start = rng.choice(["", "\r"]), rng.choice([1] * 7 + [2])
        rows += [
            (file_id, line_no, "in/a.csv", text + line_ending)
            for line_no, text in enumerate(lines, start)
        ]
    return rows


def _random_order_tables(rng: Random) -> dict[str, list[tuple]]:
    dates = [
        "1998-01-05",
        "1998-02-28",
        "1998-03-01",
        "1998-03-31",
        "1998-04-01",
        "1999-01-01",
    ]
    return {
        "region": [(0, "EAST"), (1, "WEST")],
        "nation": [(0, "A", 0), (1, "B", 0), (2, "C", 1)],
        "customer": [
            (key, rng.choice([0, 1, 2, 9, None]), rng.choice(["X", "Y", "", None]))
            for key in range(20)
        ],
        "orders": [
            (
                rng.choice([*range(23), None]),
                rng.choice(["F", "O", "f", None]),
                order_date,
            )
            for order_date in rng.choices([*dates, None], k=400)
        ],
    }
