"""Small edge-case input tables with many duplicates, ties, nulls and malformed strings.

All values, including the deliberately corrupted ones, are synthetic test data.
"""

import math
import random

from funnelfit.sources import tables
from tests.support import make_timestamp, write

CHANNELS = [
    *("Affiliate", "Direct", "Email", "Organic", "SEM", "SEO", "Social") * 2,
    *(None, None, "", "email", " SEM"),
    *("R\u00e9seau", "Re\u0301seau", "(none)", "a > b", "it's ${x}\\"),
]
PAGES = [None, "", "/", "/a?x=1", "/a?x=2?y", "?q", "/商品", "(none)"]
FLAGS = [0, 0, 0, 0, 1, 1, None, 2]
# Boundaries of the path analyses' date range, and the hour skipped by daylight saving time.
TIMES = [
    make_timestamp(0, 23, 3599),
    make_timestamp(1),
    make_timestamp(151, 23, 3599.5),
    make_timestamp(152),
    make_timestamp(71, 2, 1800),
    make_timestamp(71, 3),
]
TIMES += [make_timestamp(day, day % 24) for day in range(-10, 165, 9)] + [
    make_timestamp(36),
    make_timestamp(63),
    make_timestamp(64),
]
BAD_NUMBERS = [None, math.nan, math.inf, -math.inf]
SESSION_NUMBERS = [
    None,
    "",
    " ",
    "４２",
    "1e3",
    "-5",
    "GA7",
    "1 2",
    "12\n",
    "\t12",
    "007",
    " 31  ",
]
SESSION_TIMES = [
    *(
        None,
        "",
        "0",
        "9999999999",
        "14818334440",
        "-1",
        "1.5",
        "2017-04-09",
        "2017-02-30 10:00:00",
    ),
    *(
        "2016-02-29 10:00:00",
        "2017-03-02 24:00:00",
        "2016-12-31 23:59:60",
        "2017-3-2 10:00:00",
    ),
    *(
        "2017-03-02T10:00:00",
        "2017-03-02 10:00:00 utc",
        "2017-03-02 10:00:00\n",
        " 1486401861  ",
    ),
    *("0000-01-01 00:00:00", "1582-10-10 00:00:00"),
    *("2017-03-12 02:30:00 UTC", "2017-13-01 00:00:00"),
]
NUMBER_TEXTS = [
    "",
    "NA",
    "NaN",
    "Inf",
    "2d",
    "1f",
    "0x10",
    "２",
    " 2 ",
    "\t2",
    "+.5",
    "5.",
    ".",
]
NUMBER_TEXTS += ["-1E-2", "1e", "1e999", "1_0"]
HOT_USER = 1


def _random_user_id(rng):
    return (
        HOT_USER
        if rng.random() < 0.35
        else rng.choice([2, 2, 2, 2, 3, 3, 3, *range(-3, 60)])
    )


def _random_number(rng, low, high):
    return (
        rng.choice(BAD_NUMBERS)
        if rng.random() < 0.01
        else float(rng.randint(low, high))
    )


def _add_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 5) + rows[:1] * 40
    return rng.sample(rows, len(rows))


def generate_web_sessions(rng):
    rows = []
    for session_no in range(400):
        user_id = _random_user_id(rng)
        session_time = rng.choice(TIMES)
        flags = (0, 0) if user_id == 2 else rng.choices(FLAGS, k=2)
        loaded_at = session_time + (
            make_timestamp(1, rng.choice([1, 24, 24, 90]), rng.randint(0, 1))
            - make_timestamp(1)
        )
        rows.append(
            (
                f"GA{session_no}",
                user_id,
                rng.choice(CHANNELS),
                session_time,
                *flags,
                rng.choice(PAGES),
                loaded_at,
            )
        )
    rows.append(
        ("GA400", 70, None, make_timestamp(300), 0, 0, None, make_timestamp(300))
    )
    rows.append(
        ("GA401", 71, "Radio", make_timestamp(40), 0, 1, None, make_timestamp(40))
    )
    return _add_duplicates(rng, rows)


def user_funnel(rng):
    channels = [*CHANNELS, "Phone", None]
    times = [*TIMES, None, None, None]
    user_ids = [user_id for user_id in range(-3, 66) if user_id % 9]
    return [
        (user_id, *rng.choices(channels, k=2), *rng.choices(times, k=2))
        for user_id in user_ids
    ]


def generate_session_feed(rng, sessions):
    rows = []
    for i in range(250):
        session_id, *_, loaded_at = rng.choice(sessions)
        session_no = rng.choice(
            [session_id[2:], session_id[2:], str(rng.randint(500, 530))]
        )
        session_time = f"{rng.choice(TIMES):%Y-%m-%d %H:%M:%S}" + rng.choice(
            ["", " UTC"]
        )
        if i < len(SESSION_NUMBERS):
            session_no = SESSION_NUMBERS[i]
        elif i < len(SESSION_NUMBERS) + len(SESSION_TIMES):
            session_time = SESSION_TIMES[i - len(SESSION_NUMBERS)]
        user_id = None if rng.random() < 0.05 else _random_user_id(rng)
        received_at = rng.choice(
            [loaded_at, loaded_at, make_timestamp(-20), make_timestamp(200)]
        )
        details = (*rng.choices(FLAGS, k=2), rng.choice(PAGES), received_at)
        rows.append(
            (i, session_no, user_id, rng.choice(CHANNELS), session_time, *details)
        )
    rows.append(
        (900, "401", 72, "Print", "1486401861", 0, 0, None, make_timestamp(200))
    )
    return _add_duplicates(rng, rows)


def generate_funnel_updates(rng):
    channels = [*CHANNELS, *[None] * 15, "Trade Show"]
    rows = [
        (
            update_id,
            rng.choice([None, HOT_USER, *range(75)]),
            *rng.choices(channels, k=2),
            rng.choice(TIMES),
        )
        for update_id in range(150)
    ]
    return _add_duplicates(rng, rows)


def heating_choices(rng):
    rows = []
    for case_id in range(400):
        scale = 400 if case_id % 97 == 0 else 1
        costs = [_random_number(rng, 2000 * scale, 6000 * scale) for _ in range(5)]
        costs += [_random_number(rng, 400 * scale, 1800 * scale) for _ in range(5)]
        choice = rng.choice(
            [*["gc", "gr", "ec", "er", "hp"] * 8, None, "GC", "gc ", "oil"]
        )
        district = rng.choice(
            ["North"] * 8 + ["north"] * 3 + [None, None, "(none)", "", "Hill"]
        )
        rows.append(
            (
                case_id,
                choice,
                *costs,
                _random_number(rng, 1, 8),
                district,
                rng.choice(TIMES),
            )
        )
    return _add_duplicates(rng, rows)


def cooling_choices(rng):
    choices = [*["gcc", "ecc", "erc", "hpc", "gc", "ec", "er"] * 5, None, "ECC"]
    rows = []
    for case_id in range(120):
        cost_offset = 5_000_000 if case_id % 30 == 0 else 0
        install_costs = [
            _random_number(rng, 2000 + cost_offset, 7000 + cost_offset)
            for _ in range(7)
        ]
        rows.append(
            (
                case_id,
                rng.choice(choices),
                *install_costs,
                *(_random_number(rng, 200, 2000) for _ in range(9)),
            )
        )
    return rows


def rail_choices(rng):
    ranges = [(10, 60), (50, 200), (0, 2), (0, 2)] * 2
    rows = []
    for choice_id in range(300):
        person_id = None if rng.random() < 0.03 else _random_user_id(rng)
        choice = rng.choice([*"AB" * 15, None, "a", "C"])
        rows.append(
            (
                choice_id,
                person_id,
                choice,
                *(_random_number(rng, *bounds) for bounds in ranges),
            )
        )
    return _add_duplicates(rng, rows)


def generate_rail_uploads(rng):
    edge_case_keys = ["", "NA", "-1", "1.0", "1" * 19, "9" * 18, "007", " 7 ", "７"]
    lines = [
        None,
        "",
        "   ",
        "\t",
        ",,,,,,,,,,",
        " choiceid ,id",
        ",".join(tables.RAIL_CHOICES.columns),
    ]
    for _ in range(200):
        fields = [
            str(rng.randint(1, 120)),
            str(rng.randint(1, 9)),
            rng.choice([*"AB" * 6, "B ", "a", ""]),
        ]
        fields += [
            rng.choice(NUMBER_TEXTS + ["1.5"] * 20)
            for _ in range(rng.choice([8] * 12 + [7, 9]))
        ]
        if rng.random() < 0.2:
            fields[rng.randint(0, 1)] = rng.choice(edge_case_keys)
        lines.append(",".join(fields))
    return rng.sample(list(enumerate(lines)), len(lines))


def trip_offers(rng):
    modes = ["air", "car", "coach", "rail", "taxi"]
    rows = []
    for situation_id in range(250):
        offered_modes = rng.sample(modes, rng.randint(1, 5))
        if rng.random() < 0.15:
            offered_modes.append(rng.choice([None, "Air", *offered_modes]))
        booked_modes = rng.choices(offered_modes, k=rng.choice([1] * 8 + [0, 2]))
        price_offset = 30_000 if situation_id % 40 == 0 else 0
        for mode in offered_modes:
            person_id = rng.choice([situation_id // 3] * 30 + [None, 999])
            chosen = mode in booked_modes or rng.choice([False, False, None])
            attributes = (
                _random_number(rng, 20 + price_offset, 150 + price_offset),
                _random_number(rng, 60, 400),
                _random_number(rng, 0, 2),
            )
            rows.append((situation_id, person_id, mode, chosen, *attributes))
    rows += [
        (900, 1, "air", True, 1.0, 1.0, 0.0),
        (900, 1, "air", True, 1.0, 1.0, -0.0),
    ]
    rows += [
        (901, 1, "air", True, None, 1.0, 0.0),
        (901, 1, "air", True, 1.0, None, 0.0),
    ]
    rows += [
        (902, 1, "air", False, 1.0, 1.0, 0.0),
        (902, 1, "air", None, 1.0, 1.0, 0.0),
    ]
    rows += [(903, 1, "car", False, float(price), 1.0, 0.0) for price in range(60)]
    return _add_duplicates(rng, rows)


def write_all(data_dir, seed=0):
    rng = random.Random(seed)
    sessions = generate_web_sessions(rng)
    write(data_dir, tables.WEB_SESSIONS, sessions)
    write(data_dir, tables.SESSION_FEED, generate_session_feed(rng, sessions))
    write(data_dir, tables.USER_FUNNEL, user_funnel(rng))
    write(data_dir, tables.FUNNEL_UPDATES, generate_funnel_updates(rng))
    write(data_dir, tables.HEATING_CHOICES, heating_choices(rng))
    write(data_dir, tables.COOLING_CHOICES, cooling_choices(rng))
    write(data_dir, tables.RAIL_CHOICES, rail_choices(rng))
    write(data_dir, tables.RAIL_UPLOADS, generate_rail_uploads(rng))
    write(data_dir, tables.TRIP_OFFERS, trip_offers(rng))
    scenarios = [(1, "hp", 0.5, None), (2, "gc", math.nan, 2.0), (3, None, 2.0, 2.0)]
    scenarios += [(4, "HP", 0.1, 0.1), (5, "er", 0.0, math.inf), (6, "ec", -1.0, 1e6)]
    write(data_dir, tables.COST_SCENARIOS, scenarios)
