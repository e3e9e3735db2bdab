"""A tiny crawl that is nothing but awkward cases. Every row is made up for the tests."""

from datetime import datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LOWEST, HIGHEST = -(2**63), 2**63 - 1
NAN = float("nan")


def at(day: int, hour: float = 12) -> datetime:
    """Return the UTC timestamp for the given day and hour, where day 1 is 2025-03-01."""
    return datetime(2025, 2, 28, tzinfo=timezone.utc) + timedelta(days=day, hours=hour)


WEB_LINKS = [
    *[(1, 2), (1, 2), (2, 1), (2, 2), (2, 3), (3, 4), (4, 2), (4, 5)],
    *[(10, 11), (11, 12), (12, 13), (13, 14)],
    *[(LOWEST, HIGHEST), (HIGHEST, 0), (0, -1)],
    *[(20, 20), (21, None), (None, 22), (None, None), (3, None)],
    *[(30, 31)] * 1201,
]

# Synthetic edge-list lines, many of them deliberately malformed.
LINES = {
    "mixed bag+1%.txt": [
        *[
            "# header",
            "1\t2",
            "+2\t003",
            " 3 \t 4 ",
            "4\t5\textra",
            "5\t6\t# note",
            "6\t6",
        ],
        *[
            "",
            "   ",
            "7 8",
            "7,8",
            "x\t1",
            "1.0\t2",
            "\t1\t2",
            "1\t\t2",
            "1\t-",
            "1e3\t2",
        ],
        *["١\t2", "1 \t2", "1\t2 ", "1\t2\x0b", "1_000\t2", "0x10\t2", "+-1\t2"],
    ],
    "wide.txt": [
        *[
            f"{LOWEST}\t{HIGHEST}",
            f"{HIGHEST + 1}\t1",
            f"1\t{LOWEST - 1}",
            "0" * 40 + "9\t-0",
        ],
        *["2147483647\t-2147483648", "2147483648\t9", "2\t9", "2\t9"],
    ],
    "007": ["# nothing but a comment"],
}

ALIASES = [
    *[
        ("9", "10"),
        ("", " "),
        ("a", "A"),
        ("a", "a "),
        ("a", "A"),
        ("07", "7"),
        ("x", "x"),
    ],
    *[("é", "é"), ("\U0001f600", "￿"), ("￿", ""), ("t\tab", "#")],
    *[("z" * 5000, "z" * 5001), (None, "a"), ("b", None), ("7", "07")],
]

LINK_CHANGES = [
    (1, 5, 10, "add", at(1), at(1)),
    (1, 5, 10, "add", at(1), at(9)),
    (2, 1, 2, "remove", at(1, 23.9), at(2, 1)),
    (3, 12, 13, "remove", at(2), at(2)),
    (4, 12, 13, "add", at(1), at(8)),
    (5, 30, 31, "add", at(2), at(2)),
    (6, 30, 31, "remove", at(2), at(2)),
    (7, 40, 41, "remove", at(3), at(3)),
    (8, 40, 41, "add", at(3), at(4, 5.99)),
    (9, 41, 10, "add", at(3, 0), at(4, 6)),
    (10, 42, 43, "add", None, at(5)),
    (11, 44, 44, "add", at(5), at(5)),
    (12, None, 1, "add", at(5), at(5)),
    (13, 1, 50, "ADD", at(5), at(5)),
    (14, 1, 51, None, at(5), at(5)),
    (15, 10, 5, "add", at(6), at(6)),
    (16, LOWEST, 40, "add", at(8, 0), at(7, 23.9)),
    (17, 60, 61, "remove", at(8), at(8)),
    (18, 43, 5, "add", at(9), at(9, 23)),
]

PAGES = [
    (2, "a.example", 10, at(1)),
    (3, "a.example", None, at(1)),
    (4, "A.example", 5, None),
    (5, "a.example", 1, at(0)),
    (10, None, None, None),
    (11, "", None, None),
    (LOWEST, "b.example", 7, at(2)),
    (HIGHEST, "a.example", 7, at(2)),
    (20, "c.example", 1, at(1)),
    (99, "a.example", 1, at(1)),
]

FINGERPRINTS = [
    *[
        (1, "cert", "x"),
        (2, "cert", "x"),
        (2, "cert", "x"),
        (3, "tracker", "x"),
        (4, "cert", "X"),
    ],
    *[(2, "contact", "y"), (LOWEST, "contact", "y"), (5, "cert", ""), (6, "cert", "")],
    *[(7, None, "z"), (8, None, "z"), (9, "", "z"), (10, "", "z"), (11, "cert", None)],
    *[(12, "cert", " "), (13, "cert", " ")],
]

_SCORED_ROWS = [
    *[
        (1, 2, 90, 1),
        (2, 1, 10, 0),
        (2, 3, 70, 1),
        (1, 3, 70, 0),
        (3, 4, 69, None),
        (4, 4, 99, 0),
    ],
    *[(5, 6, None, 1), (7, 7, None, 1), (LOWEST, HIGHEST, 50, 1), (3, 8, 70, 0)],
    *[
        (100 + step, 101 + step, 95 if step < 21 else 55 + step, None)
        for step in range(23)
    ],
]
SCORED_PAIRS = [
    (pair_id, src, dst, score, 0.5, None, NAN, pair_id / 40, verdict)
    for pair_id, (src, dst, score, verdict) in enumerate(_SCORED_ROWS)
]

PURCHASES = [
    *[
        (1, 1, 46.0),
        (2, 1, 50.0),
        (2, 1, 50.0),
        (3, 2, 46.0),
        (1, 2, 45.9),
        (4, 2, NAN),
    ],
    *[(5, None, 50.0), (6, 3, None), (HIGHEST, LOWEST, 47.0), (LOWEST, LOWEST, 47.0)],
]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}
_NUMBERED_LINES = [
    (name, line_no, line)
    for name, lines in LINES.items()
    for line_no, line in enumerate(lines, 1)
]

TABLES = {
    "web_links": ("src bigint, dst bigint", WEB_LINKS),
    "chain_links": (
        "src bigint, dst bigint",
        [(1, 2), (2, 3), (3, 1), (4, None), (5, 5), (7, 6)],
    ),
    "edge_lines": ("file_name string, line_no bigint, line string", _NUMBERED_LINES),
    "headerless_lines": (
        "file_name string, line_no bigint, line string",
        _NUMBERED_LINES,
    ),
    "alias_pairs": ("src string, dst string", ALIASES),
    "link_feed": (
        "event_id bigint, src bigint, dst bigint, op string, "
        "event_time timestamp, arrived_at timestamp",
        LINK_CHANGES,
    ),
    "web_nodes": (
        "node_id bigint, host string, size_bytes bigint, fetched_at timestamp",
        PAGES,
    ),
    "start_nodes": (
        "node_id bigint, url string",
        [(1, "a"), (4, "b"), (14, "c"), (77, "d")],
    ),
    "node_marks": ("node_id bigint, kind string, mark string", FINGERPRINTS),
    "scored_pairs": (
        "pair_id bigint, src bigint, dst bigint, score int, url_sim double, title_sim double, "
        "link_overlap double, size_ratio double, verdict int",
        SCORED_PAIRS,
    ),
    "lineitem": ("l_orderkey bigint, l_partkey bigint, l_quantity double", PURCHASES),
    "customer": (
        "c_name string, c_nationkey int",
        [("a", 0), ("a", 0), (None, 1), ("b", None)],
    ),
    "nation": (
        "n_nationkey int, n_name string, n_regionkey int",
        [(0, "N0", 0), (1, "N1", 0)],
    ),
    "region": ("r_regionkey int, r_name string", [(0, "R0"), (1, "R1")]),
}


def write_odd_crawl(folder: Path, **row_overrides: list[tuple]) -> None:
    """Write each table to ``<name>.parquet``. ``row_overrides`` replaces rows by table name."""
    for name, (schema, rows) in TABLES.items():
        fields = (field.split() for field in schema.split(", "))
        columns = {
            column: pa.array(values, _ARROW_TYPES[dtype])
            for (column, dtype), values in zip(
                fields, zip(*row_overrides.get(name, rows))
            )
        }
        pq.write_table(pa.table(columns), folder / f"{name}.parquet")
