"""A small synthetic study dataset covering the edge cases that the schemas allow.

Includes tics and positions at the 32-bit limits, runs that cross slice and cell boundaries, ties
of every kind, an oversized lobby, empty and look-alike names, orphaned foreign keys and malformed CSV lines.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta
from pathlib import Path

from tests.support import write_tables
from ticscope.operators.relational import MEMBERS_PER_BLOCK
from ticscope.operators.sequences import SLICE_WIDTH
from ticscope.schema import EXPERIENCE_LEVELS, GAME_STATES, GENRES, STAGING

INT_MAX, INT_MIN = 2**31 - 1, -(2**31)
NAN, INFINITY = float("nan"), float("inf")

# A Sunday when daylight saving time starts in many time zones, skipping 02:00 to 03:00.
START = datetime(2025, 3, 9, 1, 30)

NAMES = [
    "",
    "ana",
    "Ana",
    "ana ",
    "\u00e9",
    "e\u0301",
    'a,"b"',
    "\U0001f3ae",
    "\uffee",
    "x" * 1200,
    "twin",
    "twin",
]
LOBBY_PLAYER_COUNT = MEMBERS_PER_BLOCK + 6
VOLUNTEER_COUNT = len(NAMES) + LOBBY_PLAYER_COUNT


def write_edge_case_study(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    volunteers = _make_volunteers(rng)
    participants = _make_participants(rng)
    items = _make_items()
    answers = _make_answers(rng)
    staging_rows = _make_staging_rows(rng)
    return write_tables(
        output_dir,
        volunteers=volunteers,
        players=_make_players(volunteers),
        game_maps=_make_maps(),
        games=_make_games(rng),
        participants=participants,
        telemetry=_make_telemetry(rng, [row[0] for row in participants]),
        ux_items=items,
        ux_answers=answers,
        ux_responses=_make_responses(rng, answers, items),
        raw_telemetry=staging_rows,
        telemetry_csv=_make_upload_lines(),
        ux_score_feed=_make_score_feed(rng),
    )


def _random_timestamp(rng: random.Random) -> datetime | None:
    return (
        None if rng.random() < 0.1 else START + timedelta(hours=11 * rng.randrange(5))
    )


def _make_volunteers(rng: random.Random) -> list[tuple]:
    names = [*NAMES, *(f"guest{i}" for i in range(LOBBY_PLAYER_COUNT))]
    return [
        (
            f"u{i}",
            name,
            rng.choice([*GENRES, "Male", "", None]),
            rng.choice([*EXPERIENCE_LEVELS, " expert", None]),
            _random_timestamp(rng),
            rng.choice([True] * 6 + [False, None]),
        )
        for i, name in enumerate([*names, "absent", "never played"])
    ] + [("u-gone", "withdrawn", None, None, START, False)]


def _make_players(volunteers: list[tuple]) -> list[tuple]:
    profiles = [
        (f"p{i}", user[0], user[1])
        for i, user in enumerate(volunteers[:VOLUNTEER_COUNT])
    ]
    return [
        *profiles,
        ("", "u1", "second profile"),
        ("p-stray", "u-unknown", "stray"),
        ("p-gone", "u-gone", "withdrawn"),
    ]


def _make_maps() -> list[tuple]:
    return [
        ("m0", 3, "E3M2", "Cistern", 100, 100),
        ("m1", 3, "E3M2", "Annex", 0, None),
        ("m2", 5, "E3M2", "Cistern", 100, -1),
        ("m3", 5, None, None, None, None),
        ("m4", 5, None, "Nameless", 1, 1),
        ("m5", 0, "e3m2", None, 1, 1),
        ("m6", 1, "E1M1", "Never played", 1, 1),
    ]


def _make_games(rng: random.Random) -> list[tuple]:
    def make_game(game_id: str) -> tuple:
        start = rng.choice([_random_timestamp(rng), datetime(2025, 4, 14)])
        map_id = rng.choice(
            ["m0", "m0", "m0", "m1", "m2", "m3", "m4", "m5", "m-unknown"]
        )
        return (
            game_id,
            map_id,
            rng.choice([*GAME_STATES, "abandoned", "abandoned ", None]),
            start,
            _random_timestamp(rng),
        )

    return [
        ("lobby", "m0", "active", START, None),
        *(make_game(f"g{i}") for i in range(30)),
    ]


def _make_participants(rng: random.Random) -> list[tuple]:
    player_ids = [*(f"p{i}" for i in range(len(NAMES) + 3)), "", "p-stray", "p-unknown"]
    game_players = [("lobby", f"p{i}") for i in range(len(NAMES), VOLUNTEER_COUNT)]
    game_players += [
        (f"g{game}", rng.choice(player_ids))
        for game in range(32)
        for _ in range(rng.choice([1, 1, 1, 2, 4]))
    ]
    game_players += [("g1", "p3"), ("g2", "p4"), ("g3", "p5")]
    return [
        (f"s{i}", game, player, _random_timestamp(rng), _random_timestamp(rng))
        for i, (game, player) in enumerate(game_players)
    ]


def _make_telemetry(rng: random.Random, participant_ids: list[str]) -> list[dict]:
    points = []
    for i, participant_id in enumerate([*participant_ids[:-2], "s-unknown"]):
        tic, x, y = (
            rng.choice([-70, 0, SLICE_WIDTH - 141, SLICE_WIDTH - 141]),
            0.0,
            -500.0,
        )
        for _ in range(3 if i < LOBBY_PLAYER_COUNT else rng.choice([1, 2, 40, 40, 70])):
            points.append((participant_id, tic, x, y))
            tic += rng.choice(
                [0, 1, 35, 35, 35, 35, 35, 35, 70, 71] * 3 + [350, 351, 3 * SLICE_WIDTH]
            )
            dx, dy = rng.choice(
                [(0, 0)] * 6
                + [
                    (250, 0),
                    (250, 0),
                    (0, 250),
                    (-250, 0),
                    (-0.5, 0),
                    (18, 24),
                    (0, -1050),
                ]
            )
            x, y = x + dx, y + dy
    points += [
        (participant_ids[-2], INT_MIN, INT_MIN * 250.0, INT_MAX * 250.0),
        (participant_ids[-2], INT_MIN + 40, INT_MIN * 250.0 + 250, INT_MAX * 250.0),
        (participant_ids[-2], INT_MAX - 40, INT_MAX * 250.0, INT_MIN * 250.0),
        (participant_ids[-2], INT_MAX - 1, INT_MAX * 250.0 + 100, INT_MIN * 250.0),
        (participant_ids[-2], INT_MAX, 0.0, 0.0),
    ]
    points += [
        (participant_ids[-3], tic, 9.0, 9.0)
        for tic in range(20 * SLICE_WIDTH - 100, 22 * SLICE_WIDTH + 100, 70)
    ]
    rng.shuffle(points)
    delays = [timedelta(minutes=minutes) for minutes in (0, 0, 30, 60, 100, 1350)]
    delays.append(timedelta(minutes=130, microseconds=1))
    return [
        {
            "tel_id": f"t{i}",
            **dict(zip(("participant_id", "tic", "pos_x", "pos_y"), point)),
            "pos_z": rng.choice([0.0] * 20 + [None, NAN]),
            "angulo": rng.choice([0.0] * 20 + [359.9, 360.0, -1.0, None, NAN]),
            "salud": rng.choice(
                [100] * 8 + [0, 50, 200, 201, -1, INT_MAX, INT_MIN, None]
            ),
            "armadura": rng.choice([0] * 20 + [201, None]),
            "municion": rng.choice([999] * 20 + [5, 1000, None]),
            "registered_at": START + rng.choice(delays),
        }
        for i, point in enumerate(points)
    ]


def _make_items() -> list[tuple]:
    def make_questionnaire(
        instrument_id: str, name: str, scale: tuple, items: list[tuple]
    ) -> list[tuple]:
        return [
            (f"{instrument_id}-{i}", instrument_id, name, "1", None, *scale, *item)
            for i, item in enumerate(items)
        ]

    needs_items = [
        (position, "worded in reverse (R)" if position == 2 else "(R) plain", subscale)
        for position, subscale in enumerate(
            ["Agency"] * 3 + ["Mastery"] * 3 + ["Kinship", "Kinship", None], 1
        )
    ]
    base_items = [(1, "text", "Mastery"), (2, "text", "Mastery")]
    return [
        *make_questionnaire("needs", "NEEDS9", (1, 5), needs_items),
        *make_questionnaire(
            "wide",
            "\U0001f3ae" * 64,
            (INT_MIN, INT_MAX),
            [(1, "a (R)", "mastery"), (2, "b", "mastery")],
        ),
        *make_questionnaire(
            "open", "OPEN", (None, 3), [(1, "", "s" * 64), (2, "", "s" * 64)]
        ),
        *make_questionnaire("long", "n" * 65, (3, 3), base_items),
        *make_questionnaire("twin-a", "TWIN", (5, 1), base_items),
        *make_questionnaire("twin-b", "TWIN", (1, 5), base_items),
        *make_questionnaire("flat", "FLAT", (3, 3), [(0, None, None)]),
        *make_questionnaire("slip", "SLIP", (1, 5), [(1, "a", None), (1, "b", None)]),
        *make_questionnaire("mute", "MUTE", (1, 5), [(1, None, "s" * 65)]),
        *make_questionnaire("mixed", "MIXED", (1, 5), base_items[:1]),
        ("mixed-1", "mixed", "MIXED", None, None, 1, 5, 2, "text", None),
    ]


def _make_answers(rng: random.Random) -> list[tuple]:
    submissions = [(f"u{i}", "needs") for i in range(2, 50)] + [
        ("u-gone", "needs"),
        ("u-unknown", "needs"),
    ]
    submissions += [
        (
            f"u{rng.randrange(14)}",
            rng.choice(["needs", "wide", "open", "twin-b", "unknown"]),
        )
        for _ in range(25)
    ]
    return [
        (
            f"a{i}",
            *submission,
            rng.choice([_random_timestamp(rng), datetime(2025, 4, 1)]),
        )
        for i, submission in enumerate(submissions)
    ]


def _make_responses(
    rng: random.Random, answers: list[tuple], items: list[tuple]
) -> list[tuple]:
    responses = []
    for answer_id, _, instrument_id, _ in [
        *answers[:-1],
        ("a-unknown", None, "needs", None),
    ]:
        scores = rng.choice(
            [[1, 2, 3, 4, 5]] * 4 + [[3], [None], [-4, -1, 0, 2, 99, None]]
        )
        item_ids = [
            item[0]
            for item in items
            if item[1] == instrument_id and rng.random() < 0.95
        ]
        responses += [
            (answer_id, item, rng.choice(scores))
            for item in [*item_ids, *rng.choices(["needs-0", "open-0", "lost"])]
        ]
    return [(f"r{i}", *response) for i, response in enumerate(responses)]


def _make_staging_rows(rng: random.Random) -> list[dict]:
    edge_cases = [(column, None) for column in STAGING.columns] + [
        *(
            ("episode", 0),
            ("tic", 0),
            ("tic", INT_MAX),
            ("pos_x", NAN),
            ("pos_y", -INFINITY),
            ("pos_z", NAN),
        ),
        *(
            ("pos_x", 2**31 * 250.0),
            ("pos_x", 2**31 * 250.0 - 1),
            ("pos_y", INT_MIN * 250.0),
            ("pos_y", INT_MIN * 250.0 - 1),
        ),
        *(
            ("angulo", 360.0),
            ("angulo", NAN),
            ("salud", 201),
            ("armadura", -1),
            ("municion", 1000),
            ("fov", NAN),
        ),
    ]

    def make_row() -> dict:
        episode_and_map = rng.choice([(3, "E3M2"), (4, "E3M2"), (3, "e3m2"), (9, "")])
        player_name = rng.choice([*NAMES, "absent", "stray", "newcomer"])
        values = (
            player_name,
            *episode_and_map,
            rng.choice(["", "c1,r1", "c2"]),
            rng.randrange(1, 4),
            1.0,
            2.0,
            rng.choice([0.0, 8.0]),
        )
        return dict(
            zip(STAGING.columns, (*values, 0.0, 0.0, 0.0, 0.0, 90.0, 200, 0, 999))
        )

    valid_rows = [make_row() for _ in range(120)]
    return [
        *valid_rows,
        *valid_rows[:9],
        *valid_rows[:3],
        *({**make_row(), name: value} for name, value in edge_cases),
        dict.fromkeys(STAGING.columns),
    ]


def _make_upload_lines() -> list[tuple]:
    def make_line(**overrides: str) -> str:
        defaults = dict(
            zip(STAGING.columns, "ana,1,E1M2,c,5,1.5,2,0,,,,,,100,0,7".split(","))
        )
        return ",".join({**defaults, **overrides}.values())

    valid = [
        make_line(),
        make_line(),
        make_line(
            player_name='"a,""b"""',
            celda_250='""',
            tic=" +7 ",
            pos_x='" -1e2 "',
            pos_y=".5",
            pos_z="5.",
        ),
        make_line(
            player_name='""',
            celda_250="back\\slash\\",
            tic='"0000000000012"',
            fov="-infinity",
            momentum_x="nAn",
        ),
        make_line(
            player_name="ana ",
            map_code='"' + 'long "" ' * 2000 + '"',
            momentum_y="+INFINITY",
            momentum_z="1E+2",
        ),
        make_line(player_name="\U0001f3ae", tic=str(INT_MAX)),
    ]
    invalid = [
        make_line(tic="0"),
        make_line(player_name=""),
        make_line(pos_x="NaN"),
        make_line(salud=str(INT_MIN)),
        "," * 15,
    ]
    malformed = [
        *(
            "",
            make_line() + ",",
            make_line().rpartition(",")[0],
            ",".join(STAGING.columns),
        ),
        *(
            make_line(map_code='"open'),
            make_line(map_code='in"side'),
            make_line(map_code='"a"b'),
            make_line(map_code=' "padded"'),
        ),
        *(
            make_line(tic='""'),
            make_line(tic=" "),
            make_line(tic="5.0"),
            make_line(tic=str(2**31)),
            make_line(tic="٥"),
            make_line(tic="5\t"),
        ),
        *(
            make_line(fov="inf"),
            make_line(fov="1d"),
            make_line(fov="0x10"),
            make_line(fov="1e"),
            make_line(fov="."),
            make_line(fov='"1,5"'),
        ),
    ]
    files = {
        "sound": valid,
        "more": [make_line(tic="1", pos_x="4.5", pos_y="6")],
        "header only": [],
    }
    files.update(
        {
            f"bad {i}": [make_line(), bad_line, make_line()]
            for i, bad_line in enumerate([*invalid, *malformed])
        }
    )
    files["both"] = [make_line(), invalid[0], malformed[0], malformed[1]]
    return [
        (name, i, text)
        for name, lines in files.items()
        for i, text in enumerate(['any "header', *lines], 1)
    ][::-1]


def _make_score_feed(rng: random.Random) -> list[tuple]:
    return [
        (
            rng.choice([*NAMES, "guest60", "withdrawn", "nobody", None]),
            rng.choice(["NEEDS9"] * 4 + ["needs9", "TWIN", "SLIP", "OPEN", None]),
            rng.choice([1, 1, 2, 3, 9, 10, None]),
            rng.choice([-3, 1, 2, 5, 99, None]),
            _random_timestamp(rng),
        )
        for _ in range(600)
    ]
