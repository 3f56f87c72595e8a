"""Small synthetic input tables covering the edge cases their schemas allow."""

from datetime import datetime, timedelta
from itertools import product
from math import inf, nan
from operator import mul
from random import Random

INT_MAX = 2**31 - 1
START = datetime(2025, 3, 1, 23, 59, 59)

# IDs whose numeric, UTF-16 and code point sort orders differ; '7' is both a user ID and an ISBN.
USERS = [
    "9",
    "10",
    " 9",
    "",
    "7",
    "é",
    "～",
    "😀",
    'o"b',
    "a;b",
    *(f"u{n}" for n in range(14)),
]
ISBNS = [
    "7",
    "007",
    "1x",
    "1X",
    "",
    "～",
    "😀",
    "0-1",
    *(f"{n:03d}X" for n in range(26)),
]
HEAVY_USER = USERS[0]

TITLES = [
    "Dune",
    " Dune ",
    "dune",
    "   ",
    "100% _Wool_",
    "a\\b",
    "\tÉté",
    "Été",
    "Дюна",
    "x" * 3000,
]
AUTHORS = [
    "Ann Lee",
    "Ann Lee ",
    "ann lee",
    "Joanna Leeds",
    "Lee; Ann",
    "村上",
    " ",
    "Bo",
    None,
]
YEARS = [
    "1800",
    "2030",
    "1799",
    "c1999",
    "-1999",
    "001999",
    "1999.0",
    "99999999999",
    "１９９９",
    "",
    None,
]
LOCATIONS = [
    "a, b, usa",
    "c,  USA ",
    "x, y, españa",
    "no comma",
    "cut, ",
    ",",
    "",
    None,
]
AGES = [
    4.9,
    5.0,
    17.9,
    18.0,
    30.0,
    30.0,
    35.0,
    49.5,
    120.0,
    121.0,
    -1.0,
    0.0,
    nan,
    inf,
    None,
]
LIMIT_VALUES = [None, 0, -1, 1, 3, 10, 120, INT_MAX]
SEARCH_TERMS = [
    "Dune",
    "DUNE",
    " Dune",
    "e",
    " ",
    "%",
    "_",
    ".*",
    "\\",
    "É",
    "дюна",
    "上",
    "x" * 2999,
    "DuneAnn",
    "",
    None,
]

CSV_HEADERS = {
    "ratings": '"User-ID";"ISBN";"Rating"',
    "users": '"User-ID";"Location";"Age"',
    "books": "ISBN;Book-Title;Book-Author;Year-Of-Publication;Publisher;Image-URL-S;Image-URL-M;Image-URL-L",
    "prices": "Price",
}
MALFORMED_LINES = {
    "ratings": [
        "9;7;07",
        '"9";"7";"+6"',
        "9;007;7.5",
        "10;7;NULL",
        "10;1x; 7",
        "n;7;11",
        "n;8;99999999999",
        "n;9;-0",
        "only",
        ";;",
        '"";"7";"3"',
        '"a;b";"o""b";4;extra',
        "#1;a\\;5",
        " 9 ;7 ;2",
    ],
    "users": [
        '9;"a;b";NULL',
        '10;"say ""hi""";30',
        '7;"";x',
        "n;short",
        "m;x;30s",
        "k;x;1e1",
        "j;x;NaN",
        ";x;20",
        "9;later;200",
        "é;x;17.5;extra",
    ],
    "books": [
        "7; New ; Ann ;c2001;P;s;m;l",
        '007;"A;B";;0',
        "new;T",
        "untitled;;A",
        ";T;A;1999;P;s;m;l",
        "1x;   ;A;1999.0;P;s;m;l;extra",
        "7;a\\;\tb;1;;;;",
    ],
    "prices": ["ignored"],
}


def _generate_ratings(rng: Random) -> list[tuple]:
    dense = [
        (user, isbn, rng.choice([0, 3, 4, 8, 8, 10]))
        for user, isbn in product(USERS, ISBNS)
    ]
    rows = [row for row in dense if row[0] == HEAVY_USER or rng.random() < 0.7]
    biclique = [
        (f"club{user}", f"rare{book}", 9) for user, book in product(range(5), repeat=2)
    ]
    # Each of these users has five ratings, but k-core filtering removes them iteratively from the chain's ends.
    chain = [
        (f"chain{user}", f"link{user + offset}", 6)
        for user in range(12)
        for offset in range(5)
    ]
    dirty_rows = product(
        ["9", "loner", None], ["7", "unknown", None], [None, -1, 1, 11, INT_MAX]
    )
    return [*rows, *rows[:40], *biclique, *chain, *dirty_rows]


def _generate_events(rng: Random) -> list[tuple]:
    events = [
        (
            event_id,
            rng.choice([*USERS[:6], HEAVY_USER, HEAVY_USER, "newcomer", None]),
            rng.choice([*ISBNS[:9], "debut", None]),
            rng.choice([0, 2, 4, 7, 10, 10, 11, None]),
            rng.random() < 0.25,
            START + timedelta(seconds=rng.randrange(3), days=rng.choice([0, 0, 40])),
            START + timedelta(days=rng.randrange(60)),
        )
        for event_id in range(200)
    ]
    return [
        *events,
        *events[::9],
        (999, "nobody", "never rated", None, True, START, START),
    ]


def _generate_csv_lines(rng: Random) -> list[tuple]:
    rows = []
    for feed, malformed_lines in MALFORMED_LINES.items():
        lines = [*malformed_lines, "", "   ", CSV_HEADERS[feed]]
        files = {
            "b": (0, lines),
            "a": (1, lines[::-2]),
            "c": (1, rng.choices(lines, k=6)),
            "d": (2, []),
        }
        for name, (day, content) in files.items():
            numbered_lines = enumerate([CSV_HEADERS[feed], *content], start=1)
            rows += [
                (f"{feed} {name}.csv", line_no, feed, START + timedelta(day), text)
                for line_no, text in numbered_lines
            ]
    return rows


def _generate_vectors(rng: Random, ids: list[str]) -> list[tuple]:
    base = [rng.uniform(-1, 2) for _ in range(20)]
    edge_cases = [
        base,
        [0.0] * 20,
        base,
        [2 * value for value in base],
        [-value for value in base],
        base,
    ]
    return list(
        zip(ids, [*edge_cases, *([rng.uniform(-1, 2) for _ in range(20)] for _ in ids)])
    )


def _generate_holdout_predictions(rng: Random) -> list[tuple]:
    rows = []
    for user, isbn in product(USERS, [*ISBNS, *(f"old{n}" for n in range(40))]):
        if user == HEAVY_USER or rng.random() < 0.1:
            rating, split = 0 if user == "10" else rng.randrange(11), rng.choice(
                ["validation", "test"]
            )
            scores = [
                5.0,
                5.0,
                7.25,
                -1.5,
                0.0,
                rng.random(),
                12.0,
                None,
                nan,
                inf,
                -inf,
            ]
            models = rng.sample(["als", "reranker"], rng.choice([1, 2, 2, 2]))
            rows += [
                (user, isbn, rating, rng.choice(scores), model, split)
                for model in models
            ]
    return [
        *rows,
        ("9", "solo", 5, 4.0, "constant", "test"),
        ("9", "solo", 5, None, "silent", "test"),
    ]


def _build_requests(payloads: list[tuple]) -> list[tuple]:
    return [
        (request_id, START, *payload) for request_id, payload in enumerate(payloads)
    ]


def tables() -> dict[str, list[tuple]]:
    """Return deterministic rows for every input table, keyed by table name."""
    rng = Random(1)
    readers = [
        (user, rng.choice(LOCATIONS), rng.choice(AGES))
        for user in [*USERS[:9], "idle", None] * 3
    ]
    readers += [(user, "town, usa", 30.0) for user in USERS[9:-1]]
    books = [
        (
            isbn,
            *map(
                rng.choice,
                ([*TITLES, None], AUTHORS, YEARS, ["P", None], "ab", ["m", None], "l"),
            ),
        )
        for isbn in [*ISBNS[:-2], *ISBNS[:10], *ISBNS[:3], "unrated", None]
    ]
    favourite_authors = [
        None,
        [],
        [None],
        [""],
        ["Lee", "Ann Lee", "Lee"],
        ["ann", None, "nobody", "上"],
        ["Bo"] * 30,
    ]
    recommend_payloads = product(
        [HEAVY_USER, "10", " 9", "é", "u13", "stranger", "", None],
        LIMIT_VALUES,
        [None, True, False],
    )
    return {
        "ratings": _generate_ratings(rng),
        "readers": readers + readers[:5],
        "books": books + books[:5],
        "csv_lines": _generate_csv_lines(rng),
        "rating_events": _generate_events(rng),
        "recommend_requests": _build_requests(list(recommend_payloads)),
        "new_user_requests": _build_requests(
            [
                (
                    rng.choice([None, 0, -1, 17, 18, 29, 30, 49, 50, 999]),
                    None,
                    authors,
                    None,
                    limit,
                )
                for authors, limit in product(favourite_authors, LIMIT_VALUES)
            ]
        ),
        "search_requests": _build_requests(list(product(SEARCH_TERMS, LIMIT_VALUES))),
        "user_factors": _generate_vectors(rng, [*USERS[:-4], "gone"]),
        "item_factors": _generate_vectors(rng, [*ISBNS[:-5], "gone"]),
        "past_holdouts": _generate_holdout_predictions(rng),
    }


def build_learnable_tables() -> dict[str, list[tuple]]:
    """Return the edge-case tables plus users and books whose ratings derive from their stored latent factors."""
    rng, rows_by_table = Random(2), tables()

    def generate_factors(prefix: str, count: int) -> list[tuple]:
        vectors = (
            [rng.uniform(1.3, 3), rng.gauss(), rng.gauss()] + [0.0] * 17
            for _ in range(count)
        )
        return [(f"{prefix}{i}", vector) for i, vector in enumerate(vectors)]

    user_factors = generate_factors("reader", 150)
    item_factors = generate_factors("novel", 80)
    for (user, user_vector), (isbn, item_vector) in product(user_factors, item_factors):
        if rng.random() < 0.4:
            rows_by_table["ratings"].append(
                (
                    user,
                    isbn,
                    min(10, max(0, round(sum(map(mul, user_vector, item_vector))))),
                )
            )
    rows_by_table["user_factors"] += user_factors
    rows_by_table["item_factors"] += item_factors
    return rows_by_table
