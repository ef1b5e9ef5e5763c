"""A small edge-case dataset with nulls, blank strings, duplicates, ties and hot keys.

All names, lines and documents are synthetic test data, including the malformed ones.
"""

import json
import random

from cohorts.operators.features import NUMERIC_FEATURES
from tests.support import at

USERS = [
    "",
    " u1",
    "U1",
    'say "hi", u',
    "🎵",
    "￮",
    *(f"u{number}" for number in range(1, 25)),
]
ARTISTS = [
    None,
    "",
    " ",
    "None",
    "Ab",
    "ab",
    " AB　",
    "Abba Road",
    "É",
    "é",
    "(.*",
    "Ж\\",
    "🎵",
    "a",
]
ARTISTS += [f"The Band {number}" for number in range(12)]
TRACKS = [
    None,
    "",
    "\t",
    "Intro",
    "INTRO ",
    '"Heroes',
    "ab",
    "the band 1 tribute",
    "la " * 900 + "Abba Road",
]
TRACKS += [f"Song {number}" for number in range(6)]
ACCOUNTS = ["", "guest", *(f"account{number}" for number in range(14))]
SOURCES = ["u1", None, "", "", "u2", "u2", "u5", "u23", "u24", "loner", "gone", "🎵"]


def tables() -> dict[str, list[tuple]]:
    """Generate the rows for each input table, keyed by table name."""
    rng = random.Random(5)

    def sample_skewed(values: list, hot_key: object) -> object:
        return hot_key if rng.random() < 1 / 3 else rng.choice(values)

    def sample_song() -> tuple:
        return sample_skewed(ARTISTS, "Ab"), rng.choice(TRACKS)

    def sample_timestamp():
        return at(rng.randrange(40) * 777_600 - rng.choice([0, 3600]))

    plays = [
        (sample_skewed(USERS[:-3], "u2"), sample_timestamp(), *sample_song())
        for _ in range(1400)
    ]
    plays += [("u22", at(), f"Rare {number}", "Intro") for number in range(30)] + [
        ("u23", at(), "ab", "Song 1")
    ] * 25
    listens = [
        (user, played_at, rng.choice([None, "m1"]), artist, None, track)
        for user, played_at, artist, track in plays
    ]
    profiles = [
        (
            user,
            rng.choice(["m", "f", "M", "f ", None]),
            rng.choice([None, float("nan"), 0.0, 31.5, 44.0]),
            None,
            None,
        )
        for user in [*USERS[2:], "stranger"]
    ]
    event_kinds = ["commit"] * 12 + ["clear", "Commit", ""]
    events = [
        (
            event_id,
            sample_skewed([None, *ACCOUNTS], "guest"),
            rng.choice(event_kinds),
            *sample_song(),
            sample_timestamp(),
        )
        for event_id in range(300)
    ]
    request_texts = [
        *ARTISTS[:15],
        *USERS[:8],
        "u2　",
        "band",
        "THE BAND 11",
        "Abba Roads",
        "%",
        "?!",
        "a__b",
        "no match",
    ]
    requests = [
        (kind, text)
        for kind in ("search", "lookup", "login", "Search")
        for text in request_texts
    ]
    requests = [
        (request_id, at(), *request) for request_id, request in enumerate(requests)
    ]
    return {
        "listens": listens + listens[:50],
        "profiles": profiles + profiles[:5],
        "user_segments": [
            (user, sample_skewed([0, 1, 4], 1), rng.choice([0, 0, 1, 7]))
            for user in USERS
            if user != "u5"
        ]
        + [("loner", 3, 2)],
        "artist_segments": [
            (artist, rng.choice([0, 1, 5])) for artist in [*ARTISTS[1:-2], "Unplayed"]
        ],
        "saved_model": [
            (
                feature,
                rng.random(),
                rng.choice([0.0, 1.0, 40.0]),
                [rng.gauss(0, 1) for _ in range(5)],
            )
            for feature in ("unused", *NUMERIC_FEATURES)
        ],
        "accounts": [
            (account, source, not source and account != "account1")
            for account, source in zip(ACCOUNTS, SOURCES)
        ],
        "saved_songs": [
            (sample_skewed(ACCOUNTS[:-5], "guest"), *sample_song(), sample_timestamp())
            for _ in range(500)
        ],
        "history_events": events + events[:20],
        "app_requests": requests + requests[::7],
        "listen_lines": _number_lines(
            {"a.tsv": _LISTEN_LINES, "b.tsv": _LISTEN_LINES[:4]}
        ),
        "profile_lines": _number_lines(_PROFILE_FILES),
        "history_files": list(enumerate(_DOCUMENTS)),
    }


def _number_lines(files: dict[str, list[str]]) -> list[tuple]:
    lines = [
        (file_name, line) for file_name, content in files.items() for line in content
    ]
    return [(line_id, *line) for line_id, line in enumerate(lines)]


_LISTEN_LINES = [
    'u1\t2025-01-07T10:00:00Z\tm\t"Heroes\t\tNone\r',
    "new\t2024-03-10T02:30:00Z",
    "u1\t2025-01-07T10:00:00Z\t\t NA \t\tback\\slash\r\r",
    "u1\t2025-01-07T10:00:00Z\t\t\t\t\t",
    "",
    "\r",
    " ",
    "\t2025-01-07T10:00:00Z",
    "u1,2025-01-07T10:00:00Z",
    *(
        f"u1\t{timestamp}"
        for timestamp in (
            "2025-02-29T10:00:00Z",
            "2024-02-29T23:59:59Z",
            "2025-01-07T24:00:00Z",
            "",
        )
    ),
    *(
        f"u1\t{timestamp}"
        for timestamp in (
            "2025-01-07T10:00:60Z",
            "2025-01-07 10:00:00Z",
            "2025-1-07T10:00:00Z",
        )
    ),
    *(
        f"u1\t{timestamp}"
        for timestamp in (
            "2025-01-07T10:00:00Z ",
            "2025-01-07T10:00:00Z\r\r",
            "1500-01-07T10:00:00Z",
        )
    ),
]
_PROFILE_FILES = {
    "a.tsv": [
        "",
        "#id\tgender\tage\r",
        "u1\tm\t31.0",
        "u2\tf\tn/a",
        "\tm\t3",
        "u3\tm\t3\textra",
        "u4",
        "u5\t\t-4",
    ],
    "b.tsv": [
        "age\tuserid\tage\tcountry\tmood",
        "NaN\tu1\t5",
        '1e3\tu6\t5\t"Peru',
        " 7\tu7",
        "7.\tu8",
        "\r",
    ],
    "c.tsv": ["name\tage", "u2\t50"],
    "d.tsv": ["userid\t#id\tregistered", "wrong\tu9\tMar 7, 2021"],
}
_SONG = {
    "artist_name": ' É "x" \\',
    "track_name": "🎵",
    "committed_at": "2024-03-10T02:30:00",
    "mood": [1],
}
_DOCUMENTS = [
    json.dumps(
        {
            "a": [_SONG, 3, None, "text", [], {}, _SONG],
            "b": {"0": _SONG},
            "c": None,
            "a.b c": [_SONG],
        }
    ),
    json.dumps(
        {"a": [{**_SONG, "committed_at": "2024-02-30T10:00:00", "track_name": None}]},
        indent=2,
        ensure_ascii=False,
    ),
    json.dumps(
        {
            "a": json.dumps([_SONG]),
            "": [{"committed_at": "2024-05-01T10:00:00Z"}, {"committed_at": 5}],
        }
    ),
    json.dumps({"a": [_SONG]})[:-1],
    *(
        json.dumps({"a": [_SONG]}) + suffix
        for suffix in (" \n", "x", "]", ", {}", "{}")
    ),
    *("", " ", "null", "{}", "7", json.dumps([{"a": [_SONG]}]), "{'a': [{}]}"),
]
