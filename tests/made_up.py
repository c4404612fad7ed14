"""Small synthetic test tables, including deliberately malformed values."""

import math
from datetime import UTC, datetime
from random import Random

# The last two sort one way by UTF-8 bytes and the other way by UTF-16 code units.
USERS = [f"u{n}" for n in range(45)] + [
    "U1",
    " u1",
    "u1 ",
    "u,1",
    "u\\",
    "x" * 320,
    "ｋ",
    "🎵",
]
SONGS = [f"s{n}" for n in range(30)] + ["S1", "s1 ", "local:a/thé.mp3", "ｋ", "🎵"]
ARTISTS = ["10000", "9999", "9999 ", "07", "7", '"Zed', "ｋ", "🎵"] + [
    f"a{n}" for n in range(8)
]
NOTIFICATIONS = [
    "9",
    "10",
    "010",
    "null",
    "a/b=c",
    "_n",
    "n 🎵",
    "p" * 300,
    "n1",
    "n2",
    "n3",
    "n4",
]
NEW_SONGS = [
    "r1",
    "r2",
    "R2",
    "r3",
    "007",
    "local:b/, 🎵" + "நி" * 100,
    "%41",
    "s1",
    "s31",
]

VALID_DATES = [
    "20230227",
    "20230228",
    "20230301",
    "20230305",
    "20230306",
    "20230402",
    "20240229",
]
INVALID_DATES = [
    "20230229",
    "20231301",
    "20230100",
    "00000000",
    "2023-03-01",
    "202303",
    "20230301\n",
]
INVALID_DATES += ["٢٠٢٣٠٣٠١", "+2020301", " 2023031", "00000101"]
VALID_TIMESTAMPS = [
    "1677455999",
    "1677456000",
    "1677542399",
    "1678000000",
    "0000000000",
    "9999999999",
]
INVALID_TIMESTAMPS = [
    "0",
    "-1",
    "NaN",
    "1677456000123",
    "-167745600",
    "1677456000 ",
    "1677456000\n",
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate low-cardinality tables with many ties, duplicates, nulls and invalid values."""
    rng = Random(seed)

    def sample_value(values: list, *rare_pools: list):
        if rng.random() < 0.08:
            return rng.choice([None, ""])
        return rng.choice(rng.choice([values] * 4 + list(rare_pools)))

    def make_play(users: list[str], songs: list[str]) -> tuple:
        song = sample_value(songs, ["s0", "local:c, d"])
        return (
            sample_value(users, ["u0"]),
            sample_value(VALID_TIMESTAMPS, INVALID_TIMESTAMPS),
            song,
            sample_value(VALID_DATES, INVALID_DATES),
        )

    def make_click() -> tuple:
        notification = sample_value(NOTIFICATIONS, ["unknown"])
        first_day = len(notification or "") % 4
        return (
            notification,
            sample_value(USERS, ["stranger"]),
            sample_value(VALID_DATES[first_day:], INVALID_DATES),
        )

    def make_feed_line(fields: tuple) -> tuple[str, str]:
        texts = [(field or "").replace("\n", "") for field in fields]
        quoted = [
            f'"{text}"' if "," in text or rng.random() < 0.1 else text for text in texts
        ]
        output_fields = rng.choice(
            [quoted] * 6 + [quoted[:2], [*quoted, "surplus", ""]]
        )
        return rng.choice(["a.csv", "b 1+%.csv", "c.csv"]), ",".join(output_fields)

    def make_catalog_line() -> str:
        artists = rng.choices([*ARTISTS, ""], k=rng.choice([0, 1, 1, 1, 2, 3]))
        return ",".join([rng.choice(SONGS), *artists]) + rng.choice(["", "", ",,"])

    def make_release() -> tuple:
        artists = [sample_value(ARTISTS) for _ in range(rng.randrange(6))]
        announced_at = rng.choice(
            [None, *(datetime(2023, 4, day, tzinfo=UTC) for day in (1, 2))]
        )
        return (
            sample_value(NEW_SONGS, SONGS),
            rng.choice([artists] * 5 + [None]),
            announced_at,
        )

    def make_vector() -> list[float]:
        return [0.1] + [rng.gauss(0, 1) for _ in range(63)]

    edge_case_lines = [
        ("a.csv", line)
        for line in ("", "  ", ",,,", "#1,2,3,4", "user_id,ts,song_id,date")
    ]
    catalog = [make_catalog_line() for _ in range(45)] + [
        "",
        ",,",
        ",a1",
        "s31",
        " ",
        "s0,,a1",
    ]
    vectors = [make_vector() for _ in range(40)]
    vectors += [vectors[0]] * 3 + [None, [], make_vector()[:63], [*make_vector(), 1.0]]
    vectors += [
        [invalid, *make_vector()[1:]]
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    segments = [-5, 0, 1, 1, 1, 2, 3, 4, 5, 9, 10, 11, 12, 2**40]
    return {
        "plays": [make_play(USERS[:40] + USERS[45:], SONGS) for _ in range(330)],
        "song_metadata": [(line,) for line in catalog + catalog[:4]],
        "notification_artists": [
            (sample_value(NOTIFICATIONS), sample_value(ARTISTS, ["z"]))
            for _ in range(50)
        ],
        "notification_clicks": [make_click() for _ in range(400)],
        "listener_segments": [
            (user, rng.choice(segments)) for user in USERS[:1] + USERS[5:]
        ]
        + [("silent", 77)],
        "play_feed": [
            make_feed_line(make_play(USERS, SONGS + NEW_SONGS)) for _ in range(150)
        ]
        + edge_case_lines,
        "click_feed": [make_feed_line(make_click()) for _ in range(200)]
        + edge_case_lines,
        "song_releases": [make_release() for _ in range(30)],
        "embeddings": [
            (1000 - i, values, rng.choice([0, 1, 2, None]))
            for i, values in enumerate(vectors)
        ]
        + [(1, make_vector(), 9)],
    }


GENRES = ("jazz", "rap", "folk")


def make_clustered_tables(seed: int = 3) -> dict[str, list[tuple]]:
    """Generate three 40-user clusters that each play one artist and mostly click that artist's notification.

    The feed adds new users and a new song per cluster, plus one user who only plays an unknown song.
    """
    rng = Random(seed)
    plays, clicks, feed = [], [], [("second.csv", "lost-0,,stray-song,")]
    for genre in GENRES:
        songs = [f"{genre}-song-{i}" for i in range(12)]
        for i in range(40):
            user = f"{genre}-{i}"
            plays += [(user, None, song, None) for song in rng.sample(songs, 10) * 3]
            if i < 30:
                clicks.append((f"{genre}-news", user, "20230301"))
        first_plays = [*songs[:9], f"{genre}-hit"] * 3
        feed += [("first.csv", f"{genre}-new,,{song},") for song in first_plays]
        feed += [("second.csv", f"{genre}-late,,{genre}-hit,")] * 30
    return {
        "plays": plays,
        "song_metadata": [
            (f"{song},{song.split('-')[0]}",) for song in {p[2] for p in plays}
        ],
        "notification_artists": [(f"{genre}-news", genre) for genre in GENRES],
        "notification_clicks": [*clicks, ("jazz-news", "rap-0", "20230301")],
        "play_feed": feed,
    }
