"""Small edge-case test datasets with ties, nulls, duplicates and special characters.

All names and CSV lines are synthetic, and many are intentionally malformed.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta

NAMES = [
    *(
        None,
        "",
        " ",
        "NULL",
        "#hash",
        "Ada",
        "ada",
        " Ada",
        "Ada\N{NO-BREAK SPACE}",
        "\tAda",
    ),
    *(
        "\N{IDEOGRAPHIC SPACE}Vel\N{THIN SPACE}",
        "VÉL",
        "Ve\N{COMBINING ACUTE ACCENT}l",
        "Novel",
    ),
    *(
        'Ivo, "Jr"',
        '"',
        "back\\slash\\",
        "two\nlines",
        "dos\r\nend",
        "mac\rend",
        "100%",
        "江戸",
    ),
    *(
        "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
        "\N{CLAPPER BOARD}",
        "long " * 1200 + "vel",
    ),
]
GENDER_CODES = [None, -1, 0, 1, 1, 1, 2, 2, 3, 9]
DEPARTMENTS = [
    None,
    "",
    "Unknown",
    "acting",
    "Directing",
    "Directing",
    "Writing",
    *["Acting"] * 6,
]
EDGE_SCORES = [
    *(None, 0.0, 0.00005, 0.00015, 0.6, 0.6, 1.0005, 1.005, 2.0, 2.99994, 2.99995, 3.0),
    *(8.0, 9.99995, 10.0, 19.99994, 20.0, 20.00004, -1.00005, -7.5),
]
HEADER = "name,gender,known_for_department,original_name,popularity"
BAD_LINES = {
    "blank": [None, ""],
    "bad_quoting": [
        '"Ada,1,Acting,Ada,1',
        'A"da,1,Acting,Ada,1',
        '"A"da,1,Acting,Ada,1',
        '"',
    ],
    "field_count": [
        " ",
        "Ada,1,Acting,Ada",
        "Ada,1,Acting,Ada,1,",
        "Ada;1;Acting;Ada;1",
    ],
    "bad_gender": [
        HEADER,
        "Ada, 1,Acting,Ada,1",
        "A,1.0,B,C,x",
        "A,1234567890,B,C,1",
        "A,١,B,C,1",
    ],
    "bad_popularity": [
        f"A,1,B,C,{score}" for score in ("high", "1e3", ".5", "1234567", "1 ")
    ],
}
GOOD_LINES = {
    "Ada,1,Acting,Ada,20.0": ("Ada", 1, "Acting", "Ada", 20.0),
    '"Ivo, ""Jr""","2","","",-1.5': ('Ivo, "Jr"', 2, None, None, -1.5),
    " Di ,3, Art,\\,007": (" Di ", 3, " Art", "\\", 7.0),
    '"""",0,",",江戸,"0.00005"': ('"', 0, ",", "江戸", 0.00005),
    '"' + 'a""' * 20_000 + '",2,Crew,x,3': ('a"' * 20_000, 2, "Crew", "x", 3.0),
}


def raw_people() -> list[tuple]:
    rng = random.Random(1)
    rows = [_generate_person(rng) for _ in range(700)]
    rows += [("Extra", 2, "Acting", "Extra", 0.6)] * 350
    rows += [("Even", 1, "Catering", None, 1.4)] * 3 + [
        ("Mute", 2, "Subtitling", None, None)
    ] * 2
    rows += [
        ("Only", 0, "Puppetry", "Only", 999_999.9999),
        (None, 1, "Acting", None, 250.0),
    ]
    rows += [("Half", 1, "Halves", "Half", score) for score in (0.0, 0.0005, 0.001)]
    rng.shuffle(rows)
    return rows


def partner_people() -> list[tuple]:
    rng = random.Random(5)
    partner_rows = [_generate_person(rng) for _ in range(80)]
    return [*raw_people()[:50], *partner_rows, ("New", 3, "Stunts", "", 7.0)]


def csv_uploads() -> list[tuple]:
    """Generate CSV uploads covering each header and line variant, plus files with fuzzed quoting."""
    rng = random.Random(6)
    lines = [
        *GOOD_LINES,
        *(line or "" for lines in BAD_LINES.values() for line in lines),
    ]
    lines += [
        '"Ann\nBo,1,Art,Bo,2\n\nLee",1,Art,"x\r\ny",3',
        "A,1,B,C,NaN",
        "A,1,B,C,1.5d",
    ]
    headers = [
        HEADER,
        "\N{BYTE ORDER MARK}" + HEADER.upper(),
        f"{HEADER},",
        f"name,{HEADER}",
        "",
    ]
    headers += [
        '"a\nnote",original_name,"gender",known_for_department,name,popularity',
        "name",
    ]
    files = [
        None,
        "",
        "\N{BYTE ORDER MARK}",
        HEADER,
        f"{HEADER}\n\n",
        f"{HEADER}\nA,1,B,C,2\r",
    ]
    for header in headers:
        for line_ending in ("\n", "\r\n"):
            body = line_ending.join(
                [header, *rng.sample(lines, len(lines)), "n,A,1,B,C,2"]
            )
            files.append(body + rng.choice(["", line_ending]))
    fragments = [
        '"',
        '"',
        '""',
        "\n",
        "\n",
        "\r\n",
        "a",
        ",",
        '",1,B,"',
        ",1,B,C,2\n",
        '",2\n',
    ]
    files += [f"{HEADER}\n" + "".join(rng.choices(fragments, k=60)) for _ in range(150)]
    return [
        (upload_id, "people.csv", content) for upload_id, content in enumerate(files)
    ]


def people_csv() -> list[tuple]:
    rng = random.Random(2)
    mixed_lines = [
        *GOOD_LINES,
        *(line for lines in BAD_LINES.values() for line in lines),
    ]
    files = {
        1: [],
        2: list(GOOD_LINES) * 2,
        3: mixed_lines,
        4: rng.choices(mixed_lines, k=9),
        5: [None],
    }
    files |= {6: ["A,1,B,C,2"], 7: ["A,1,B,C,2", "A,1,B,C,1234567890123456789"]}
    numbered_lines = [
        (file_id, line_no, text)
        for file_id, lines in files.items()
        for line_no, text in enumerate(
            ["\N{BYTE ORDER MARK}" + HEADER, *lines], start=1
        )
    ]
    return [(line_id, *line) for line_id, line in enumerate(numbered_lines)]


def source_files() -> list[tuple]:
    as_of = datetime(2024, 2, 26)
    epsilon = timedelta(microseconds=1)
    return [
        (1, "on the limit", "a.csv", as_of - timedelta(days=7), 0),
        (2, "just stale", "a.csv", as_of - timedelta(days=7) - epsilon, 11),
        (3, "still a warning", "b.csv", as_of - timedelta(days=30), 2),
        (4, "too old", "c.csv", as_of - timedelta(days=30) - epsilon, None),
        (6, None, "d.csv", as_of + timedelta(days=1), 1),
        (8, "unknown", "e.csv", as_of - timedelta(days=99), 0),
        (9, "never came", "f.csv", None, None),
    ]


def people_feed() -> list[tuple]:
    """Generate readings with coarse timestamps to force ties. One week and some days have no data."""
    rng = random.Random(3)
    days = [day for day in range(-3, 60) if not 14 <= day < 23]
    rows = []
    for reading_id in rng.sample(range(100_000), 1_500):
        day, hour = rng.choice(days), rng.choice([0, 18])
        observed_at = datetime(2024, 1, 1, hour) + timedelta(days=day)
        loaded_at = observed_at + timedelta(
            hours=rng.choice([-6, 0, 0, 0, 6, 48, 49, 200, 900])
        )
        person_id = 7 if rng.random() < 0.35 else rng.randrange(130)
        fields = (
            _generate_person(rng)
            if rng.random() < 0.5
            else ("Same", 1, None, None, 0.6)
        )
        person_id, observed_at = (
            None if rng.random() < 0.03 else key for key in (person_id, observed_at)
        )
        rows.append(
            (reading_id, person_id, observed_at, loaded_at, rng.random() < 0.1, *fields)
        )
    rows.append(
        (100_001, 500, datetime(2024, 1, 2), datetime(2024, 1, 2), False, *[None] * 5)
    )
    rows += rng.choices(rows, k=100) + [rows[0]] * 100
    rng.shuffle(rows)
    return rows


def department_sectors() -> list[tuple]:
    return [
        ("Acting", "on_camera"),
        ("Directing", "behind_camera"),
        ("Unknown", "behind_camera"),
        ("Writing", None),
        ("Stunts", "unused"),
    ]


def saved_views() -> list[tuple]:
    rng = random.Random(4)
    choices = [
        [
            None,
            None,
            [],
            [None],
            ["Acting", "Acting", None],
            ["Writing", "Unknown", "Stunts"],
        ],
        [None, None, [], ["female", "not_specified"], ["Male", "male", None]],
        [None, None, [], ["low"], ["high", "medium"]],
        [None, None, (None, None), (0.6, None), (None, 3.0), (12.0, 4.0), (-2.0, 0.6)],
        [None, None, None, None, "", "%", "VEL", "A"],
        [None, "birthday", "person_name", "person_name", "department", "gender"],
        [None, True, False],
        [None, -3, 1, 2, 3, 9, 25, 42, 43, 2**31 - 1],
    ]
    random_views = [[rng.choice(options) for options in choices] for _ in range(80)]
    last_page_views = [
        [*[None] * 5, sort_by, descending, 43]
        for sort_by in ("person_name", "department", "gender", "popularity_score")
        for descending in (True, False)
    ]
    return [
        (view_id, None, *view)
        for view_id, view in enumerate(random_views + last_page_views)
    ]


def _generate_person(rng: random.Random) -> tuple:
    name = rng.choice(NAMES)
    original_name = name if rng.random() < 0.5 else rng.choice(NAMES)
    typical_score = round(rng.lognormvariate(0.5, 1), 6)
    score = rng.choice(EDGE_SCORES) if rng.random() < 0.6 else typical_score
    return name, rng.choice(GENDER_CODES), rng.choice(DEPARTMENTS), original_name, score
