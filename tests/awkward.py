"""Generate a small catalogue dataset of edge cases. All data is synthetic and deliberately malformed."""

import math
import random

from tests.support import (
    DEFAULT_TRACK,
    make_csv_line,
    make_event,
    make_line_rows,
    make_track_rows,
)
from trackmill.schema import EXPORT_HEADER, FEATURES, NUMERIC_COLUMNS

EDGE_CASE_IDS = [None, "", " ", "T1", "t1 ", "t\U0001f3b8"]
ARTIST_NAMES = [
    *["Ann", "ann", " Ann", "Ann\t", "Bo", "Cy  D"],
    *["Zoë", "Zoe\u0308", "\u00a0Ed", "～", "\U0001f3b8", 'Q"t', "", " "],
]
TITLES = [
    "",
    " ",
    "The Best of the Best, Vol. 2",
    'Say "Hi"',
    '"',
    '""',
    "back\\",
    '\\"',
    "tab\there ",
    "two\nlines",
    "cr\rand\r\ncrlf\r",
    "#1 Hits",
    "\\N",
    "null",
    "Canção ao Vivo",
    "\U0001f3b8" * 20,
    "\U0001f3b8" * 21,
    "x" * 50,
    'long "quoted" ' * 900,
]
GENRES = [
    "pop",
    "Pop",
    "POP ",
    "rock",
    "jazz",
    'ja"zz',
    "ÇÃO",
    "～",
    "\U0001f3b8",
    " ",
    "",
    None,
]
POPULARITIES = [None, -5, -1, 0, 0, 19, 20, 49, 59, 60, 70, 79, 80, 104]
FEATURE_VALUES = [
    None,
    math.nan,
    math.inf,
    -math.inf,
    0.0,
    1e-300,
    0.071,
    0.025,
    0.1 + 0.2,
]

NUMERIC_STRINGS = [
    *[
        "",
        " ",
        "0",
        "-0",
        "-1",
        "+7",
        "007",
        "54.0",
        "0.50",
        ".5",
        "5.",
        "4.1e-05",
        "1E2",
        " 12\t",
        '"33"',
        "(54)",
    ],
    *[
        "n/a",
        "3:47",
        "54pts",
        "NaN",
        "Infinity",
        "1e999",
        "0x1p3",
        "5d",
        "1_0",
        "-",
        "٥",
        "5\u00a0",
        "5\u2028",
    ],
]
OVERFLOW_NUMERIC_STRINGS = ["2147483648", "9223372036854775808"]
CSV_FIELD_VALUES = [
    *[
        "",
        " ",
        "( )",
        "( a )",
        "[x] ",
        "\x0bpadded\x0c",
        "\u00a0",
        "back\\",
        "Ann; Bo;;Ann\t",
        "a\rb",
        "a\u2028b",
    ],
    *[
        '"a,b"',
        '"a ""b"""',
        '""',
        '""""',
        '"back\\"',
        ' "spaced"',
        'stray"quote',
        '"open',
        "un,quoted",
        '",",',
    ],
    '"' + 'long ""quoted"" ' * 900 + '"',
]


def generate_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all four tables, keyed by table name."""
    rng = random.Random(seed)
    return {
        "tracks": _generate_tracks(rng),
        "track_lines": _generate_line_rows(rng),
        "track_files": _generate_file_rows(rng),
        "track_feed": _generate_feed_events(rng),
    }


def _generate_listing(rng: random.Random, n_track_ids: int) -> dict:
    return {
        "track_id": (
            rng.choice(EDGE_CASE_IDS)
            if rng.random() < 0.1
            else f"t{rng.randrange(n_track_ids):x}"
        ),
        "artists": (
            None
            if rng.random() < 0.05
            else ";".join(rng.choices(ARTIST_NAMES, k=rng.choice([1, 1, 2, 4])))
        ),
        "album_name": rng.choice([None, *TITLES]),
        "track_name": rng.choice([None, *TITLES]),
        "popularity": rng.choice(POPULARITIES),
        "duration_ms": rng.choice([None, -1, 0, *[rng.randrange(1, 10**6)] * 9]),
        "explicit": rng.choice([None, True, False]),
        "key": rng.choice([None, -1, 3]),
        "mode": None,
        "track_genre": rng.choice(GENRES),
        **{
            name: (
                rng.choice(FEATURE_VALUES)
                if rng.random() < 0.15
                else round(rng.random(), 2)
            )
            for name in FEATURES
        },
    }


def _generate_tracks(rng: random.Random) -> list[dict]:
    rows = [_generate_listing(rng, 150) for _ in range(400)]
    for artist, degree in (("Forty-nine", 49), ("Fifty", 50), ("Silent", 50)):
        overrides = {"energy": None} if artist == "Silent" else {}
        rows += [
            _generate_listing(rng, 1)
            | {"artists": artist, "track_id": f"{artist}{n:x}", **overrides}
            for n in range(degree)
        ]
    rows = make_track_rows(rows + rng.choices(rows, k=40))
    rng.shuffle(rows)
    return rows


def _generate_feed_events(rng: random.Random) -> list[dict]:
    events = []
    for event_id in range(600):
        fetched_at = rng.randrange(-20, 200) / 2
        listing = _generate_listing(rng, rng.choice([1, 3, 300])) | {
            "removed": rng.choice([None, True, False, False, False])
        }
        if event_id % 3 == 0:
            listing |= {
                "track_id": "t0",
                "track_genre": "pop",
                "popularity": rng.choice([None, 5, 5, 5]),
            }
        if event_id % 100 == 1:
            listing["artists"] = "Forty-nine"
        received_at = fetched_at + rng.choice([-0.1, 0, 1, 48, 48.001, 400])
        events.append(
            make_event(
                event_id,
                None if rng.random() < 0.05 else fetched_at,
                received_at,
                **listing,
            )
        )
    events += rng.choices(events, k=60)
    rng.shuffle(events)
    return events


def _generate_csv_line(rng: random.Random, row_idx: int) -> str:
    fields = {
        "track_id": f"t{rng.randrange(250)}",
        "artists": ";".join(rng.choices(ARTIST_NAMES[:6], k=2)),
        "popularity": rng.randrange(-1, 101),
        "explicit": rng.choice(["True", "FALSE", " true\t", "yes", "1", ""]),
        "key": rng.choice([*range(8), *OVERFLOW_NUMERIC_STRINGS]),
        "track_genre": rng.choice(GENRES[:-1]),
        **{name: round(rng.random(), 2) for name in FEATURES},
    }
    for _ in range(rng.randrange(3)):
        fields[rng.choice(NUMERIC_COLUMNS)] = rng.choice(NUMERIC_STRINGS)
    for _ in range(rng.choice([0, 0, 1, 1, 2])):
        fields[
            rng.choice(
                ["track_id", "artists", "album_name", "track_name", "track_genre"]
            )
        ] = rng.choice(CSV_FIELD_VALUES)
    line = make_csv_line(row_idx, **fields)
    truncated_line = line[: rng.randrange(len(line))]
    malformed_lines = [
        "",
        " \t",
        "()",
        ",",
        f"  {line} ",
        f"{line}\r",
        f"{line},",
        truncated_line,
        EXPORT_HEADER,
    ]
    return rng.choice(malformed_lines) if rng.random() < 0.15 else line


def _generate_line_rows(rng: random.Random) -> list[dict]:
    lines = [_generate_csv_line(rng, row_idx) for row_idx in range(700)]
    rows = make_line_rows(lines[:400], [], lines[400:] + lines[:20])
    rng.shuffle(rows)
    return rows


def _generate_file_rows(rng: random.Random) -> list[dict]:
    headers = [
        EXPORT_HEADER,
        EXPORT_HEADER.upper(),
        ",".join(f'"{name}"' for name in ["", *DEFAULT_TRACK]),
        EXPORT_HEADER.replace("valence", "energy"),
        EXPORT_HEADER.replace("energy", " energy").replace("tempo", '"a,""b"'),
        EXPORT_HEADER.replace("artists", '"artists'),
        EXPORT_HEADER.replace("popularity", "Zest")
        .replace("mode", "Zest")
        .replace("key", "\U0001f3b8"),
    ]
    contents = [
        None,
        "",
        "\n",
        "\r\n\r\n",
        "track_id",
        "track_id\n\nt1\n \n",
        "energy,track_id\r\n1,t1\r",
    ]
    for header in headers * 4:
        line_ending = rng.choice(["\n", "\r\n"])
        lines = [
            header,
            *(
                _generate_csv_line(rng, row_idx)
                for row_idx in range(rng.choice([0, 1, 3, 30]))
            ),
        ]
        contents.append(line_ending.join(lines) + rng.choice(["", line_ending]))
    contents += contents[-3:]
    return [
        {"file_id": n, "file_name": f"drop/{n % 30}.csv", "content": text}
        for n, text in enumerate(contents)
    ]
