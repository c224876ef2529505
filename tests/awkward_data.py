"""Generate small random tables with a high proportion of edge cases.

All data is synthetic, including the malformed lines and unparseable values. Values are sampled
from short lists, so ties, duplicates and key collisions are frequent.
"""

from __future__ import annotations

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from dinemart.schemas import (
    ARCHIVE_SCHEMA,
    PLACE_DOCUMENT_SCHEMA,
    TABLE_SCHEMAS,
    USER_DOCUMENT_SCHEMA,
    VISIT_DOCUMENT_SCHEMA,
    VISIT_LIST_FIELD,
)
from tests.compare import TABLES
from tests.rows import make_arrow_table

PLACES = [f"P{number}" for number in range(990, 1004)] + ["Pé", "P😀", "P～"]
USERS = [f"U{number}" for number in range(1030, 1070)] + [""]
CUISINES = [
    "Grill",
    "Grill",
    "Grill",
    "Pizza",
    "Pizza",
    "Café",
    "Café",
    "gRILL ",
    "麺屋",
    "It's",
    "",
    None,
]
PAYMENTS = ["cash", "cash", "debit card", "Cash", "", None]
PARKING = ["none", "street", "valet", "Garage", None]
HOURS = [
    "11:30-23:00",
    "18:00-02:00",
    "00:00-00:00",
    "12:00-12:00",
    "23:59-00:00",
    "09:00-25:30",
    "closed",
    None,
]
DAYS = ["Mon;Tue;Sat", "Sun", "Sat;Sun;", "Sun;Sun", "holidays", "mon; Fri", "", None]
RATINGS = [
    "1",
    "2",
    "3",
    "4",
    "4",
    "5",
    " 4 ",
    "3.5",
    "4.005",
    "-1",
    "9",
    "4,5",
    "NaN",
    "1e1",
    "+4",
    "4\n",
    "",
    None,
]
AMOUNTS = [
    10.0,
    10.0,
    10.0,
    20.2,
    0.125,
    -0.125,
    -30.5,
    0.0,
    1.5e9,
    float("nan"),
    float("inf"),
    -float("inf"),
    None,
]
# In New York, the daylight saving transition on 2020-03-08 skipped the hour from 02:00 to 03:00.
VISIT_DAYS = [
    "2020-03-08",
    "2020-04-26",
    "2020-05-03",
    "2020-05-04",
    "2020-05-09",
    "2020-05-10",
    "2020-05-10",
]
VISIT_TIMES = [
    "00:00:00",
    "01:30:00",
    "02:30:00",
    "03:00:00",
    "12:00:00",
    "12:00:18",
    "15:00:18",
    "18:00:19",
    "23:59:59",
]
INVALID_TIMESTAMPS = [
    *(
        "2020-05-10 25:61:00",
        "2020-02-30 12:00:00",
        "10/05/2020 13:05:00",
        "2020-05-10T12:00:00",
        "2020-05-10",
    ),
    *(
        "2020-5-9 1:00:00",
        "2020-05-09 12:00:00 ",
        "0000-00-00 00:00:00",
        "a=b:c%41",
        "",
        None,
    ),
]
HOME_COORDINATES = [
    *(
        ("10.000", "179.999"),
        ("10.004", "-179.998"),
        ("10.009", "180"),
        (" 10.001 ", "-179.99"),
        ("10.013", "-180"),
    ),
    *(
        ("90", "0"),
        ("89.997", "120"),
        ("89.994", "-60"),
        ("0", "0.001"),
        ("0.002", "0"),
    ),
    *(("0", "0.0"), ("91", "10"), ("17,25", "3"), ("?", None)),
]
DELIVERY_TIMESTAMPS = [
    datetime(2020, 5, 19, 12),
    datetime(2020, 5, 20, 2, 30, 0, 500),
    datetime(2020, 5, 20, 12, 0, 18),
]
MALFORMED_LINES = [
    *("", "  ", "null", "42", "[]", "{}"),
    *('{"placeId": "", "userID": null}', '{"PLACEID": "P1", "userId": "U1"}'),
]


def write(output_dir: Path, seed: int) -> str:
    """Generate the tables, write them to `output_dir` and return its path."""
    rng = random.Random(seed)
    visits = [_random_visit(rng, VISIT_DAYS) for _ in range(700)]
    visits += [
        {
            **row,
            "dw_created_ts": _random_timestamp(rng),
            "salesamount": rng.choice(AMOUNTS),
        }
        for row in visits[:60]
    ]
    tables = {
        "place_dim": [_place(rng, placeid) for placeid in [*PLACES, "P-unvisited"]],
        "user_dim": [_user(rng, userid) for userid in [*USERS, "U-idle"]],
        "visit_fact": visits + visits[:30],
        "place_feed": _make_archive_rows(
            rng, [_random_place_document(rng) for _ in range(60)]
        ),
        "user_feed": _make_archive_rows(
            rng, [_random_user_document(rng, visits) for _ in range(90)]
        ),
    }
    return write_tables(output_dir, tables)


def write_tables(output_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write an extract as Parquet files. Tables missing from `tables` are written empty."""
    for name in TABLES:
        arrow_table = make_arrow_table(
            tables.get(name, []), TABLE_SCHEMAS.get(name, ARCHIVE_SCHEMA)
        )
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def _random_list(rng: random.Random, values: list) -> list | None:
    return (
        None
        if rng.random() < 0.1
        else rng.choices(values, k=rng.choice([0, 1, 2, 2, 3, 5]))
    )


def _random_timestamp(rng: random.Random) -> datetime:
    return datetime(2020, 5, 11) + timedelta(
        hours=rng.choice([-170, -36, 0, 36, 48, 60, 400])
    )


def _place(rng: random.Random, placeid: str) -> dict:
    opening_hours = [
        {"hours": rng.choice(HOURS), "days": rng.choice(DAYS)} for _ in range(6)
    ]
    return {
        "placeid": placeid,
        "servedcuisines": _random_list(rng, CUISINES),
        "acceptedpayments": _random_list(rng, PAYMENTS),
        "openhours": _random_list(rng, [*opening_hours, None]),
        "parkingtype": _random_list(rng, PARKING),
        "dw_created_ts": _random_timestamp(rng),
    }


def _user(rng: random.Random, userid: str) -> dict:
    latitude, longitude = rng.choice(HOME_COORDINATES)
    return {
        "userid": userid,
        "latitude": latitude,
        "longitude": longitude,
        "smoker": rng.choice(["true", " FALSE", "yes", "?", None]),
        "transport": rng.choice(["car", "car", "CAR ", "walk", "", None]),
        "birth_year": rng.choice(["1900", " 2020", "2021", "87", "1990.0", None]),
        "interest": rng.choice(["cooking", 'a "quoted"\r\nline \\ \u2028', None]),
        "activity": rng.choice(["employed", "Unknown", "?", None]),
        "weight": rng.choice(["20", "400.0", "70 kg", "19.9", " ", None]),
        "budget": rng.choice(["tight", " Generous ", "lavish", "?", None]),
        "height": rng.choice(["1.70", "0.5", ".9", "170", None]),
        "userpaymentmethods": _random_list(rng, PAYMENTS),
        "favcuisine": _random_list(rng, CUISINES),
        "dw_created_ts": _random_timestamp(rng),
    }


def _random_visit(rng: random.Random, days: list[str]) -> dict:
    visit_ts = (
        rng.choice(INVALID_TIMESTAMPS)
        if rng.random() < 0.1
        else f"{rng.choice(days)} {rng.choice(VISIT_TIMES)}"
    )
    partition = (
        rng.choice([None, "", "2020-05-10"])
        if rng.random() < 0.05
        else visit_ts and visit_ts[:10]
    )
    return {
        "userid": (
            USERS[0]
            if rng.random() < 0.3
            else rng.choice([*USERS, "u1031 ", "U-new", None])
        ),
        "placeid": (
            PLACES[0]
            if rng.random() < 0.3
            else rng.choice([*PLACES, " p991", "P-new", "", None])
        ),
        "restrating": rng.choice(RATINGS),
        "foodrating": rng.choice(RATINGS),
        "servicerating": rng.choice(RATINGS),
        "salesamount": rng.choice(AMOUNTS),
        "visitdate": visit_ts,
        "dw_created_ts": _random_timestamp(rng),
        "visitdt": partition,
    }


def _to_feed_document(rng: random.Random, row: dict, field_names: list[str]) -> dict:
    """Map a row to the feed's field names in random order, sometimes omitting fields or adding an unknown one."""
    document = {
        name: row.get(name.lower())
        for name in rng.sample(field_names, len(field_names))
        if rng.random() < 0.95
    }
    if rng.random() < 0.2:
        document["Extra"] = rng.choice(
            [1, 2.5, True, "x", None, {"a": 1}, [{"b": None}, 3, [{"c": 1}]]]
        )
    return document


def _random_place_document(rng: random.Random) -> dict:
    document = _to_feed_document(
        rng,
        _place(rng, rng.choice([*PLACES[:8], "P-new", 7])),
        PLACE_DOCUMENT_SCHEMA.names,
    )
    type_mismatches = [
        {"servedCuisines": "Grill"},
        {"openHours": ["closed"]},
        {"parkingType": [1, True]},
    ]
    return {**document, **(rng.choice(type_mismatches) if rng.random() < 0.15 else {})}


def _random_user_document(rng: random.Random, existing_visits: list[dict]) -> dict:
    userid = rng.choice([*USERS[:15], USERS[0], "U-new"])
    redelivered_visits = [row for row in existing_visits if row["userid"] == userid][:3]
    rows = [
        *redelivered_visits,
        *(
            _random_visit(rng, ["2020-05-10", "2020-05-19", "2020-05-20", "2020-05-21"])
            for _ in range(6)
        ),
    ]
    visit_documents = [
        _to_feed_document(
            rng,
            {**row, "salesamount": rng.choice([12, 7.25, -0.5, None])},
            VISIT_DOCUMENT_SCHEMA.names,
        )
        for row in rows
    ]
    document = _to_feed_document(rng, _user(rng, userid), USER_DOCUMENT_SCHEMA.names)
    document[VISIT_LIST_FIELD] = _random_list(rng, [*visit_documents, None])
    type_mismatches = [
        {"favCuisine": {}},
        {VISIT_LIST_FIELD: [{"salesAmount": "12.5"}]},
        {"smoker": False, "birth_year": 1989},
    ]
    return {**document, **(rng.choice(type_mismatches) if rng.random() < 0.15 else {})}


def _make_archive_rows(rng: random.Random, documents: list[dict]) -> list[dict]:
    lines = [
        json.dumps(document, ensure_ascii=rng.random() < 0.5) for document in documents
    ]
    lines += [
        *lines[:15],
        *MALFORMED_LINES,
        lines[0][:-9],
        lines[1] + lines[2],
        f"[{lines[3]}]",
        f" {lines[4]}\r",
    ]
    lines.append(json.dumps(documents[5], indent=1))
    rng.shuffle(lines)
    return [
        {
            "line_id": index * index - 50,
            "delivered_at": rng.choice(DELIVERY_TIMESTAMPS),
            "json_line": line,
        }
        for index, line in enumerate(lines)
    ]
