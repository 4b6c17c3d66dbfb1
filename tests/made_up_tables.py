"""Synthetic input tables for the tests, including deliberately malformed text."""

import random
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

_TIMESTAMP_TYPE = "timestamp[us]"
COLUMNS = {
    "issues": {
        "series": "string",
        "issue": "string",
        "issue_date": "date32",
        "text": "string",
    },
    "series_catalog": dict.fromkeys(
        ["series", "contents", "title", "town", "territory"], "string"
    ),
    "stop_words": {"word": "string"},
    "scored_paragraphs": {
        "series": "string",
        "issue": "string",
        "para_pos": "int32",
        "issue_date": "date32",
        "issue_label": "double",
        "cleaned_paragraph": "string",
        "margin": "double",
        "prediction": "double",
        "max_prob": "double",
        "democrat_probability": "double",
        "republican_probability": "double",
        "scored_at": _TIMESTAMP_TYPE,
    },
    "saved_model": {
        "bucket": "int64",
        "idf": "double",
        "democrat_weight": "double",
        "republican_weight": "double",
    },
    "issue_deliveries": {
        "delivery_id": "int64",
        **dict.fromkeys(["series", "issue", "kind", "date_text", "text"], "string"),
        "delivered_at": _TIMESTAMP_TYPE,
    },
    "catalog_edits": {
        "edit_id": "int64",
        **dict.fromkeys(["series", "kind", "contents"], "string"),
        "edited_at": _TIMESTAMP_TYPE,
    },
    "catalog_lines": {"line_id": "int64", "file_name": "string", "raw_line": "string"},
}

HOT_SERIES = "hot"
_SERIES = [
    "0012",
    "12",
    "",
    "Hot",
    "hot ",
    'a,"b"',
    "é𝔵",
    "\ufffd",
    *(f"s{n}" for n in range(12)),
]
_DATES = [
    date(1868, 12, 31),
    date(1869, 1, 1),
    date(1869, 12, 31),
    date(1870, 1, 1),
] + [date(1869, month, 15) for month in (1, 2, 3, 5, 9, 10)]
_CONTENTS = [
    "daily; democratic",
    "republican",
    "weekly; independent",
    "republican; democratic",
    "xref; republican",
    "Democratic",
    "daily;democratic",
    "republican ",
    'two\r\nlines, "quoted"; republican',
    "",
    "xref",
    "(no report.)",
]
_WORDS = "vote party senate freedom congress tariff Which which WHICH gold of a señor 1869".split()
_SEPARATORS = [" ", " ", " ", ", ", ",", " , ", ". ", "-\n", "\u00a0", "\n\n"]
EDGE_CASE_PARAGRAPHS = [
    "",
    "   ",
    "\t",
    "\u00a0\u2003",
    "\x1c \x85",
    "!!!",
    "a, b c, d",
    "Grant, Colfax",
    "Tax of $1,250 in 1869!",
    "party,which ,, ;which, ticket",
    "\nthird line feed\r\n\r\nno break",
    "cafe\u0301 noir ÉCOLE Straße МОСКВА 55½¾",
    "𝔞𝔟𝔠 𝔞𝔟𝔠𝔡 free_trade ☞hand",
    "слово другое",
    "vote " * 3000,
    "x" * 5000 + " tail",
]
_DATE_STRINGS = [
    *(day.isoformat() for day in _DATES),
    " 1869-05-11 ",
    "1869-12-31T23:59:59-11:00",
    "1869-03-20 at\ndawn",
    "0001-01-01",
    "0000-01-01",
    "1869-02-29",
    "1869-3-4",
    "l869-05-14",
    "1869-05-14\n",
    "١٨٦٩-05-14",
    "",
]
_CATALOG_CSV_LINES = [
    "series,title,town,territory,contents",
    '"series",title,town,territory,contents',
    "0012,The Bugle,Ash,North,weekly; democratic",
    '"a,b","The ""Crier""",,"","6,600 ""copies"""',
    ",,,,",
    '"",x,y,z,""',
    " s1 ,x,y,z, padded ",
    "#7,back\\slash,y,z,\\",
    '"""",x,y,z,""""""',
    "too,few",
    "one,field,too,many,here,now",
    's2,"unclosed,y,z,republican',
    's3,stray"quote,y,z,republican',
    's4,"closed" early,y,z,republican',
    ' "s5",x,y,z,republican',
    " ",
    "",
    None,
    'long,x,y,z,"' + 'ab""' * 20_000 + '"',
]
_CHANGE_TYPES = ["put"] * 5 + ["withdraw", "withdraw", "PUT"]


def write(output_dir: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write every table to `output_dir` as Parquet; tables missing from `rows_by_table` are empty."""
    for name, columns in COLUMNS.items():
        records = [
            dict(zip(columns, row, strict=True)) for row in rows_by_table.get(name, [])
        ]
        arrow_table = pa.Table.from_pylist(records, pa.schema(columns))
        pq.write_table(arrow_table, output_dir / f"{name}.parquet")
    return str(output_dir)


def generate_edge_case_rows() -> dict[str, list[tuple]]:
    """Generate rows for every table, skewed so one series has a third of the issues and scores."""
    generator = _Draw()
    # The hash buckets of "vote", "party", "senate" and "freedom", followed by the intercepts.
    model_rows = [
        (49918, 0.517, 0.9, -0.7),
        (184195, 1.523, -0.4, 0.3),
        (254905, 2.011, -0.2, 0.5),
        (71254, 1.0, 0.25, 0.25),
        (-1, 7.0, -0.5, 0.5),
    ]
    catalog_series = [
        HOT_SERIES,
        HOT_SERIES,
        *_SERIES[:-2],
        *_SERIES[5:12],
        "no issues",
    ]
    catalog = [
        (
            series,
            _CONTENTS[n % len(_CONTENTS)],
            "Bugle",
            "Ash",
            generator.pick(["North", "South", ""]),
        )
        for n, series in enumerate(catalog_series)
    ]
    incomplete_entries = [
        (None, "democratic", None, None, None),
        ("s11", None, None, None, None),
    ]
    return {
        "issues": generator.with_copies([generator.issue() for _ in range(150)])
        + [
            (HOT_SERIES, "odd", _DATES[1], "\n\n".join(EDGE_CASE_PARAGRAPHS)),
            (None,) * 4,
        ],
        "series_catalog": [*catalog, *catalog[3:5], *incomplete_entries],
        "stop_words": [("which",), ("which",), ("GOLD",), ("of",), ("a.b|(",), (None,)],
        "scored_paragraphs": generator.with_copies(
            [generator.score() for _ in range(400)]
        )
        + _generate_edge_case_scores(generator),
        "saved_model": model_rows,
        "issue_deliveries": generator.with_copies(
            [generator.delivery(n) for n in range(120)]
        ),
        "catalog_edits": generator.with_copies([generator.edit(n) for n in range(14)]),
        "catalog_lines": [
            (n, "supplement.csv", line) for n, line in enumerate(_CATALOG_CSV_LINES * 2)
        ],
    }


def _generate_edge_case_scores(generator: "_Draw") -> list[tuple]:
    probabilities = {
        "unscored": [None, None],
        "single": [0.9],
        "constant": [0.7] * 3,
        "balanced": [0.25, 0.75],
        "outlier": [0.001, 0.002] * 60 + [1.0],
        "on the edges": [step / 20 for step in range(2, 21)],
    }
    rows = [
        (
            series,
            *generator.score()[1:9],
            p,
            None if p is None else 1 - p,
            generator.moment(),
        )
        for series, values in probabilities.items()
        for p in values
    ]
    # The first two rows are duplicates (0.0 equals -0.0). The third differs by one microsecond.
    near_duplicates = [
        (
            "twin",
            "t",
            0,
            None,
            0.0,
            "",
            margin,
            0.0,
            0.9,
            0.9,
            0.1,
            datetime(2024, 5, 1, 0, 0, 0, micros),
        )
        for margin, micros in [(0.0, 1), (-0.0, 1), (0.0, 2)]
    ]
    return [*rows, *near_duplicates, (None,) * 12]


class _Draw:
    """Seeded random row generator that occasionally sets nullable fields to null."""

    def __init__(self) -> None:
        self.random = random.Random(7)

    def maybe(self, value):
        return None if self.random.random() < 0.05 else value

    def pick(self, values):
        return self.maybe(self.random.choice(values))

    def with_copies(self, rows: list[tuple]) -> list[tuple]:
        return rows + self.random.choices(rows, k=len(rows) // 6)

    def key(self) -> tuple:
        series = HOT_SERIES if self.random.random() < 1 / 3 else self.pick(_SERIES)
        return series, self.pick(["", "É", *(f"i{n}" for n in range(10))])

    def moment(self) -> datetime:
        offset = timedelta(
            days=self.random.randrange(3), microseconds=self.random.randrange(2)
        )
        return datetime(2024, 5, 1, 23, 59, 59, 999_999) + offset

    def text(self) -> str | None:
        n_words = self.random.randrange(25)
        return self.maybe(
            "".join(
                self.random.choice(_WORDS) + self.random.choice(_SEPARATORS)
                for _ in range(n_words)
            )
        )

    def issue(self) -> tuple:
        return *self.key(), self.pick(_DATES), self.text()

    def score(self) -> tuple:
        p = self.random.choice(
            [0.0, 0.3, 0.4, 0.5, 0.7, 1.0, *[self.random.random()] * 6]
        )
        scores = (8 * (0.5 - p), float(p < 0.5), max(p, 1 - p), p, 1 - p, self.moment())
        text = self.pick(
            ["", "gold, ", ' say "no",\r\nthen\n', "\\N", "NULL", "𝔞, ", "\ufffd, "]
        )
        metadata = (
            self.pick(range(3)),
            self.pick(_DATES),
            self.pick([0.0, 0.0, 1.0, 1.0, 2.0, 3.0]),
        )
        return *self.key(), *metadata, text, *map(self.maybe, scores)

    def delivery(self, delivery_id: int) -> tuple:
        payload = (
            *self.key(),
            self.pick(_CHANGE_TYPES),
            self.pick(_DATE_STRINGS),
            self.text(),
        )
        return delivery_id, *payload, self.moment()

    def edit(self, edit_id: int) -> tuple:
        series = self.pick([HOT_SERIES, *_SERIES[-6:]])
        return (
            edit_id,
            series,
            self.pick(_CHANGE_TYPES),
            self.pick(_CONTENTS),
            self.moment(),
        )
