"""Generate a small dataset covering the feed's edge cases and data quality issues.

All data is synthetic, and much of it is deliberately malformed.
"""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.builders import build_archive_table, article, packed, segment_line

HOT_NAME = "Hollis Varnmere"
PLAIN_NAMES = [
    f"{first} {last}" for first in ("Ada", "Bo", "Cy") for last in "KLMNOPQR"
]
EDGE_CASE_NAMES = [
    *[
        "",
        " ",
        "\u00a0",
        "null",
        "2020",
        "٢٠٣١",
        "Apollo 11",
        "News Category",
        "category five",
    ],
    *[
        "Paris, Texas",
        "Rome,Category",
        "Top 1,000 Club",
        "Hall 9,,East",
        "100% a_e [x].*",
    ],
    *["hollis varnmere", "Hollis  Varnmere ", "Hollis\u00a0Varnmere", "Holis Varnmere"],
    *["Zoë Quillan", "Zoe\u0308 Quillan", "Zo\U0001d41e Quillan", "Zo\uff45 Quillan"],
    *["aaaaaaaa", "aaaaaaaaa", "aaaaaaa", "abababab", "babababa", "back\\slash\\"],
]
EDGE_CASE_OFFSETS = ["", ",", ",,", ",-1", ",x", ",007", ",1234567890", ",٣", ",5 "]
EDGE_CASE_DATES = [
    *[
        None,
        "",
        "0",
        "2024",
        "20240310",
        "20240230120000",
        "20241301000000",
        "20240310250000",
    ],
    *[
        "20240310235960",
        "00000310000000",
        " 20240310120000",
        "+120240310120000",
        "a/b=c%é:",
    ],
    # Valid, but around or before the Unix epoch, far in the future, or in New York's DST gap.
    *[
        "12000101000000",
        "19691231235959",
        "19700101000000",
        "22240310000000",
        "20240310023000",
    ],
]
EDGE_CASE_LISTS = [None, "", ";", ";;", ",", ",;,", "Lima", ";Lima,1;;"]
SOURCES = [
    None,
    "",
    "A.example",
    *["a.example"] * 4,
    "b.example",
    "c.example",
    "d.example",
]
TONES = [
    None,
    "",
    "NaN,1",
    "1e3,0",
    "+1,0",
    ".5,0",
    "5.,0",
    "-0,1",
    "-2.5,1",
    "3",
    "0.25,7",
]
THEMES = [None, "", ";", "SPORT;", "SPORT;SPORT;LAW;", "LAW;;TRADE", " LAW;"]
PLACES = [
    None,
    "",
    "1#Oslo#NO#x;1#Bergen#NO",
    "1#Lima;2##PE#;3#Atlantis##",
    "4",
    "1#A, B#US",
]
TRANSLATIONS = [
    None,
    "",
    "srclc:fra;eng:x",
    "srclc:deu",
    "srclc:;eng:x",
    "eng:x;srclc:fra",
]

FIRST_DAY = datetime(2024, 3, 7)


def write_edge_case_tables(output_dir: Path, seed: int = 0) -> None:
    """Write all input tables to ``output_dir`` as Parquet files."""
    rng = random.Random(seed)
    lines = _segment_lines(rng)
    tables = {
        "articles": build_archive_table(_articles(rng)),
        "segment_lines": pa.Table.from_pylist(lines),
        "segments": pa.Table.from_pylist(_segments(lines)),
        "watchlists": _watchlists(rng),
        "name_aliases": pa.Table.from_pylist(_aliases()),
        "referents": pa.Table.from_pylist(_referents(rng)),
        "excluded_terms": pa.table(
            {
                "term": [
                    None,
                    "",
                    "",
                    " ",
                    "Category",
                    "Category",
                    ".*",
                    "a_e",
                    "Ada K",
                    "Bo",
                ],
                "whole_name": [
                    False,
                    False,
                    True,
                    True,
                    False,
                    False,
                    False,
                    False,
                    True,
                    True,
                ],
            }
        ),
    }
    for name, table in tables.items():
        pq.write_table(table, output_dir / f"{name}.parquet")


def _record(rng: random.Random) -> dict:
    published_at = FIRST_DAY + timedelta(days=rng.choice([0, 1, 3, 3, 3, 4, 5]))
    published_at += timedelta(
        minutes=15 * rng.randrange(96), seconds=rng.choice([0, 0, 1, 899])
    )
    late_cutoff = datetime.combine(
        published_at.date(), datetime.min.time()
    ) + timedelta(hours=26)
    names = rng.choices(
        [*[HOT_NAME] * 12, *PLAIN_NAMES, *EDGE_CASE_NAMES], k=rng.randint(1, 9)
    )
    offsets = [
        *EDGE_CASE_OFFSETS,
        *(f",{offset}" for offset in range(0, 1500, 50)),
        ",101",
    ]
    entries = ";".join(name + rng.choice(offsets) for name in names) + rng.choice(
        ["", "", ";"]
    )
    return {
        "gkgrecordid": rng.choice(
            [None, "", "x", *(f"2024030{n % 9}-{n}" for n in range(150))]
        ),
        "pubdate": (
            rng.choice(EDGE_CASE_DATES)
            if rng.random() < 0.25
            else f"{published_at:%Y%m%d%H%M%S}"
        ),
        "sourcecollectionidentifier": rng.choice([None, 1, -20]),
        "sourcecommonname": rng.choice(SOURCES),
        "documentidentifier": rng.choice([None, *(f"doc/{i}" for i in range(20))]),
        "themes": rng.choice(THEMES),
        "v2themes": rng.choice([None, "SPORT,1;SPORT,2;LAW,3;", ",4;"]),
        "v2locations": rng.choice(PLACES),
        "v2persons": rng.choice([None, "", packed(*names[:2])]),
        "v2tone": rng.choice(TONES),
        "allnames": rng.choice(EDGE_CASE_LISTS) if rng.random() < 0.1 else entries,
        "loaded_at": rng.choice(
            [
                *[published_at + timedelta(minutes=20)] * 5,
                published_at - timedelta(days=2),
                late_cutoff - timedelta(microseconds=1),
                late_cutoff,
                late_cutoff + timedelta(days=9),
            ]
        ),
    }


def _articles(rng: random.Random) -> list[dict]:
    rows = [
        _record(rng) | {"extras": rng.choice([None, ' a\tb\r\n"c" '])}
        for _ in range(400)
    ]
    extra_names = [f"Extra {i:03d}" for i in range(150)]
    rows += [article(*extra_names, day=20), article(*extra_names[60:], day=21)]
    chain = [HOT_NAME, *(f"Link {i}" for i in (4, 1, 3, 0, 2))]
    rows += [article(*pair, day=13) for pair in zip(chain, chain[1:])] * 2
    rows += [
        article("Desk Byline", name, sourcecommonname="e.example")
        for name in PLAIN_NAMES
    ]
    # Simulate data skew: duplicates of one record make up a third of the table.
    hot_record = article(
        HOT_NAME, "Ada K", "Bo L", "Cy M", day=10, gkgrecordid="20240310-flood"
    )
    return rows + [hot_record] * (len(rows) // 2)


def _segment_lines(rng: random.Random) -> list[dict]:
    files = [
        f"202403{day:02d}001500.{n}.gkg.csv" for day in (7, 10, 11) for n in (1, 2)
    ]
    files += ["20240312001500.1.gkg.csv.tmp", "notes.txt", "a b.gkg.csv"]
    corruptions = [
        *[{}] * 12,
        *({"width": width} for width in (0, 1, 10, 24, 28)),
        *(
            {"sourcecollectionidentifier": text}
            for text in ("web", "+7", "2147483648", "1.0")
        ),
        {"quotations": '"never closed'},
        {"quotations": 'a "quoted" word'},
        {"allnames": '"Ada K,1;Bo L,2"'},
        {"allnames": '"Ada "Kit" K,1;Bo L,2\\"'},
        {"allnames": '"Kit" K,1;Bo L,2'},
        {"allnames": r'"Ada \"Kit\" K,1;Bo\\ \L,2"'},
        {
            "quotations": '"closed too late',
            "allnames": 'Ada "Kit" K,1',
            "amounts": "Cy M,3",
        },
    ]
    lines = [
        (file, line_no, segment_line(**_record(rng) | rng.choice(corruptions)))
        for file in files
        for line_no in range(1, 60)
    ]
    lines += [
        (files[0], 60, " \t "),
        (files[0], 61, "\t" * 26),
        (files[0], 62, lines[0][2]),
    ]
    return [dict(zip(("file_name", "line_no", "line_text"), line)) for line in lines]


def _segments(lines: list[dict]) -> list[dict]:
    file_sizes = {"20240301000000.0.gkg.csv": 10}
    for line in lines:
        size = len(line["line_text"].encode()) + 1
        file_sizes[line["file_name"]] = file_sizes.get(line["file_name"], 0) + size
    slot_at = datetime(2024, 3, 10, 1, 45)
    size_deltas = [0, 0, 1, -1, None, 0, 0, 0]
    delays = [None, 3600.9, -0.5, 0, 86_400, 59, None, 1]
    return [
        {
            "file_name": file,
            "slot_at": slot_at,
            "listed_bytes": None if size_delta is None else size + size_delta,
            "arrived_at": None if delay is None else slot_at + timedelta(seconds=delay),
        }
        for (file, size), size_delta, delay in zip(
            file_sizes.items(), size_deltas, delays
        )
    ]


def _watchlists(rng: random.Random) -> pa.Table:
    num_rows = 120
    names = [None, "Nobody", *[HOT_NAME] * 6, *PLAIN_NAMES[:6], *EDGE_CASE_NAMES[:4]]
    thresholds = [None, -1, 0, 1, 2, 5, 63, 64, 65, 200, 2**31 - 1]
    return pa.table(
        {
            "watch_id": range(num_rows),
            "list_id": rng.choices(range(5), k=num_rows),
            "watched_name": rng.choices(names, k=num_rows),
            "first_day": [date(2024, 3, rng.randint(6, 11)) for _ in range(num_rows)],
            "final_day": [date(2024, 3, rng.randint(9, 14)) for _ in range(num_rows)],
            "threshold": pa.array(rng.choices(thresholds, k=num_rows), pa.int32()),
        }
    )


def _referents(rng: random.Random) -> list[dict]:
    def sample_nullable_list(values: list[str]) -> list[str | None] | None:
        return rng.choice([None, [], *[rng.choices([None, "", *values], k=3)] * 3])

    entries = [
        {
            "full_name": rng.choice([None, *[HOT_NAME] * 5, *PLAIN_NAMES]),
            "short_forms": sample_nullable_list(["2020", "Paris", *PLAIN_NAMES[:3]]),
            "associates": sample_nullable_list([HOT_NAME, "LAW", *PLAIN_NAMES]),
            "usual_themes": sample_nullable_list(["LAW", "SPORT", "TRADE", "Ada K"]),
        }
        for _ in range(30)
    ]
    return [
        {"referent_id": -i} | entry for i, entry in enumerate(entries + entries[:5])
    ]


def _aliases() -> list[dict]:
    chain = ["Ada K", *(f"Step {i}" for i in range(9)), "Bo K"]
    alias_pairs = [
        *zip(chain, chain[1:]),
        *[
            ("Cy K", "Cy L"),
            ("Cy L", "Cy M"),
            ("Cy M", "Cy L"),
            ("Bo M", "Bo M"),
            ("Bo N", "Bo M"),
        ],
        *[
            ("Ada L", "Ada M"),
            ("Ada L", None),
            ("Ada N", None),
            ("Ada N", "News Category"),
        ],
        *[("Holis Varnmere", "Ada R"), ("Holis Varnmere", HOT_NAME), ("Bo R", "")],
    ]
    return [
        {"alias_id": alias_id, "alias_name": alias, "target_name": target}
        for alias_id, (alias, target) in enumerate(alias_pairs)
    ]
