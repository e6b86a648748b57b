"""Small input tables that cover edge cases.

All data here, including the malformed lines and messages, is synthetic. Counts are multiples
of 1/4, so their floating-point sums are exact in any order.
"""

import random

from playmill.operators.deliveries import PLAYS_CSV_LAYOUT, SONGS_CSV_LAYOUT
from tests.support import START_TIME, timestamp_at

USERS = [-7, 0, 299, 2**31, 2**40 + 1, *range(10, 35)]
SONGS = [-3, 0, 2**33, *range(100, 137)]
HOT_SONG = 100
# U+FF5E sorts before the emoji in UTF-8 and after it in UTF-16.
LOOKALIKE_IDS = ["", "a", "B", "a ", " a", "é", "e\u0301", "\uff5e", "\U0001f3b5"]
COUNTS = [1.0, 1.0, 2.0, 2.5, 3.0, 4.25, 7.0, 0.0, -1.0, 120.0]
TITLES = [
    None,
    "",
    " padded ",
    'say "hi", twice',
    "back\\slash\\",
    "two\r\nlines\n",
    "x" * 5000,
]

MALFORMED_PLAY_LINES = [
    "1,u,s",
    "2,u,s,3,",
    '3,"open,s,3',
    '4,"closed"early,s,3',
    "5;u;s;3",
    ",u,s,3",
    '"",u,s,3',
    "1.0,u,s,3",
    "9223372036854775808,u,s,3",
    "6,u,s,NaN",
    "7,u,s,1e999",
    "8,u,s, ",
    "9,u,s,\t3",
    " ",
    PLAYS_CSV_LAYOUT.header.upper(),
]
VALID_PLAY_LINES = [
    "",
    PLAYS_CSV_LAYOUT.header,
    ' +011 ,"u,1","say ""hi""", .5e1 ',
    '12,in"side,back\\,"2"',
    '13,,"",',
    "-9223372036854775808,u10,s100,-1.",
    f'14,"{"long," * 2000}",s101,1',
]
MALFORMED_MESSAGES = [
    None,
    "",
    "()",
    "(",
    "1.0,2.0,3.0",
    "1.0,2.0,3.0,4,",
    "(1.0,2.0,3.0,4",
    "1.0,2.0,3.0,4)",
    "((1.0,2.0,3.0,4))",
    "1.5,2.0,3.0,4",
    "9007199254740992,2.0,3.0,4",
    "1.0,null,3.0,4",
    "1.0,1e400,3.0,4",
    "1.0,2.0,NaN,4",
    "1.0,2.0,\uff13,4",
    "1.0,2.0,3d,4",
    "1.0,2.0,3.0,4.0",
    "1.0,2.0,3.0,4\n",
    "(1.0,2.0,3.0,4)" * 300,
]
VALID_MESSAGES = [
    "( 1.0E1 , +100. , -.25 , +004 )",
    "-9007199254740991,9007199254740991.0,0,-9223372036854775808",
    "-0.0,0,1e2,7",
]


def make_edge_case_rows() -> dict[str, list[tuple]]:
    """Return edge-case rows for every input table, keyed by table name."""
    rng = random.Random(5)
    plays = _make_plays(rng)
    return {
        "plays": plays,
        "songs": _make_songs(rng),
        "play_lines": _to_line_rows(rng, _make_play_lines(rng, plays)),
        "song_lines": _to_line_rows(rng, _make_song_lines(rng)),
        "play_messages": _make_messages(rng),
        "stream_plays": _log(rng, plays),
        "user_factors": _vectors(rng, [*USERS[:-3], 5000, 2**62]),
        "song_factors": _vectors(rng, [*SONGS[:-3], 6000, 7000]),
    }


def _sample_song_id(rng: random.Random) -> int:
    return HOT_SONG if rng.random() < 1 / 3 else rng.choice(SONGS)


def _make_plays(rng: random.Random) -> list[tuple]:
    rows = []
    for _ in range(500):
        user = rng.choice(USERS)
        song = _sample_song_id(rng)
        fields = (f"u{user}", f"s{song}", rng.choice(COUNTS), user, song)
        tid = rng.randrange(-50, 700)
        rows.append(
            (tid, *(None if rng.random() < 0.06 else field for field in fields))
        )
    rows += [
        (800 + i, text, text, 1.0, None, None) for i, text in enumerate(LOOKALIKE_IDS)
    ]
    rows += [
        (900, "uncounted", "s6000", None, 5000, 6000),
        (901, "too wide", "s100", 2.0, 2**62, 100),
        (902, None, "no user", 3.0, None, 4242),
        (903, "u10", "s101", 1.0, 11, 102),
        (2**63 - 1, None, None, None, None, None),
    ]
    return rows + rows[:20] + rows[:1] * 30


def _make_songs(rng: random.Random) -> list[tuple]:
    rows = [
        (
            mid,
            rng.choice([f"s{song}"] * 6 + [None, "never played", *LOOKALIKE_IDS[:2]]),
            rng.choice(TITLES),
            rng.choice(TITLES),
            rng.choice([None, "", "Ann", "ann", "Ann "]),
            rng.choice([None, 0, 1999, 9999]),
            rng.choice([song] * 5 + [None, HOT_SONG]),
        )
        for mid, song in enumerate(rng.choices(SONGS, k=70), start=-5)
    ]
    return [*rows, *rows[:8], (500, "same", "Same", None, "Ann", 0, 77)]


def _make_play_lines(rng: random.Random, plays: list[tuple]) -> list[str]:
    existing_lines = [
        ",".join("" if f is None else str(f) for f in play[:4]) for play in plays[:60]
    ]
    users = [*LOOKALIKE_IDS, "u10", "u299", "newcomer"]
    songs = [*LOOKALIKE_IDS, *(f"s{song}" for song in SONGS)]
    new_lines = [
        f"{rng.randrange(1000, 1100)},{rng.choice(users)},{rng.choice(songs)},{rng.choice(COUNTS)}"
        for _ in range(120)
    ]
    return [
        *existing_lines,
        *new_lines,
        *new_lines[:10],
        *VALID_PLAY_LINES * 2,
        *MALFORMED_PLAY_LINES * 2,
    ]


def _make_song_lines(rng: random.Random) -> list[str]:
    corrections = [
        f'{600 + rng.randrange(20)},s{rng.choice(SONGS)},"Take {i}, ""live""",,Bo ,{1990 + i}'
        for i in range(30)
    ]
    valid_lines = [
        "",
        SONGS_CSV_LAYOUT.header,
        "700,same,Same,,Ann,0",
        "701,,No id,,,",
        '702,fresh,"",a,b,-5',
    ]
    malformed_lines = [
        "703,s1,t,r,a,2147483648",
        "704,s1,t,r,a,1999.0",
        "705,s1,t,r,a",
        'x,s1,"t",r,a,1',
    ]
    return [*corrections, *valid_lines, *malformed_lines, PLAYS_CSV_LAYOUT.header]


def _to_line_rows(rng: random.Random, lines: list[str]) -> list[tuple]:
    line_ids = rng.sample(range(10_000), len(lines))
    return [
        (i, rng.choice(["a.csv", "A.csv", "b.csv"]), line)
        for i, line in zip(line_ids, lines)
    ]


def _log(rng: random.Random, plays: list[tuple]) -> list[tuple]:
    users = [*USERS[5:], 8000, 2**45]
    songs = [*SONGS, 9000]
    rows = [
        (
            rng.choice(users),
            rng.choice(songs),
            rng.choice(COUNTS),
            rng.randrange(2000, 2150),
        )
        for _ in range(200)
    ]
    replays = [(u, s, rng.choice([n, 9.0]), t) for t, _, _, n, u, s in plays[:40]]
    return rows + rows[:10] + [row for row in replays if None not in row]


def _make_messages(rng: random.Random) -> list[tuple]:
    payloads = [
        rng.choice(["{}.0,{}.0,{},{}", "({}.0,{}.0,{},{})"]).format(
            rng.choice([*USERS, 8000, 8001]),
            _sample_song_id(rng),
            rng.choice(COUNTS),
            rng.randrange(200),
        )
        for _ in range(300)
    ]
    full_catalog_plays = [
        f"299,{song},1,{300 + i}" for i, song in enumerate([*SONGS, 6000, 7000])
    ]
    payloads += full_catalog_plays + VALID_MESSAGES + MALFORMED_MESSAGES * 2
    pre_epoch_offset = -START_TIME.timestamp() - 0.5
    time_offsets = [
        0,
        99.999999,
        100,
        200,
        3599.5,
        3600,
        86_399.75,
        3 * 86_400,
        pre_epoch_offset,
    ]
    rows = []
    for msg_id, payload in zip(
        rng.sample(range(-100, 10_000), len(payloads)), payloads
    ):
        arrival_offset = rng.choice(time_offsets) + rng.choice([0, 0, 0.25, 1, 19, 61])
        delay = rng.choice([None, 0, 1, 600, 600.000001, 7200, -900])
        sent_at = None if delay is None else timestamp_at(arrival_offset - delay)
        rows.append(
            (
                msg_id,
                rng.choice(["sender", None]),
                payload,
                sent_at,
                timestamp_at(arrival_offset),
            )
        )
    return rows


def _vectors(rng: random.Random, ids: list[int]) -> list[tuple]:
    vectors = [[rng.gauss(0.2, 1) for _ in range(10)] for _ in ids]
    vectors[6] = vectors[7] = vectors[0]
    vectors[8] = vectors[9] = [0.0] * 10
    return list(zip(ids, vectors))
