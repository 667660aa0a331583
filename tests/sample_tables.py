"""Generate small input tables with edge-case values. All names, texts and prices are synthetic."""

import csv
import io
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tablewright.sources.tables import POSTINGS, PRODUCTS

TABLES = (
    "job_postings",
    "product_listings",
    "posting_feed",
    "product_feed",
    "posting_files",
    "product_files",
    "skill_terms",
)

_LABELS = [
    None,
    None,
    None,
    "",
    " ",
    "Unknown",
    "null",
    'a "b", c',
    "two\nlines",
    "Décor",
    "../x",
]
_NUMBERS = [
    None,
    "",
    "4.1",
    " 3.5 ",
    "-1",
    "4.",
    ".5",
    "1e3",
    "1e999",
    "3,9",
    "5f",
    "NaN",
    "0",
]
_PRICES = [
    *(
        None,
        None,
        "",
        "499",
        "₹0",
        "₹1.0.0",
        "Sold out.",
        "₹४९९",
        " 1449",
        "-₹5",
        "$.99",
    ),
    *("₹1,23,456", "Rs. 499", "INR\xa0699", "₹5 - ₹9", "€1.941,50", "₹799", "₹800"),
    "₹" + "9" * 400,
]
_PHRASES = [
    *(
        "Python",
        "sql",
        "SPARK",
        "AWS",
        "R&D",
        "résumé",
        "NoSQL",
        "Power BI",
        "scikit-learn",
        "C++",
    ),
    *(
        "python_3",
        "Java経験",
        "𠮷R",
        "🚀Git",
        "junior",
        "Mid",
        "3-5\nyears",
        "35 years",
        "10+ years",
    ),
    *(
        "0 to 2\xa0years",
        "6+ years",
        "lead",
        "full\ttime",
        "full - time",
        "Parttime",
        "internal",
    ),
    *("remote", "401k", "401(k)", "paid time off", "paid  time off", "work from home"),
    "A/B testing",
]
_VALUES = {
    "company": [
        *(
            None,
            "",
            " ",
            "360",
            "Acme\n4.1",
            "Acme\n4.1",
            "Acme\n4.1",
            "Acme 4.1\n",
            "Acme 4.1 ",
        ),
        *(
            "ACME",
            "Acme, Inc.",
            "B2B 3 4.0",
            "1.2.3",
            "Ünï\xa0४९",
            "\u3000Wide\u2003",
            "null",
        ),
        *(
            "!!!",
            "???",
            "Co",
            'Café "Q"',
            "back\\slash",
            "Norvale Trading",
            "Norvale Tradng LLC",
        ),
        *(
            "Norvle Tradng",
            "Norvale Tardng",
            "𠮷野家ホールディング",
            "吉野家ホールディング",
        ),
    ],
    "company_rating": _NUMBERS,
    "location": [None, "", "Remote", " Padded ", "Town, Region", "#hash"],
    "job_title": [
        None,
        "",
        "Data Engineer",
        "Data Engineer",
        "Data Engineer",
        "data engineer ",
    ],
    "salary_estimate": [
        *(
            None,
            None,
            "",
            "$0 /yr",
            "$95,000 /yr (est.)",
            "$101,500 /yr",
            "$120,000 /yr",
            "-1",
        ),
        *(
            "$45.50 /hr",
            "$60 /hr",
            "$80K - $120K",
            "Est. $50/hr",
            "€55,000 per year",
            "three",
        ),
    ],
    "company_founded": [None, "1999.0", "2004", "1999.5", "Unknown", "-1", "1e30"],
    "company_revenue": [None, "", " ", "$1 to $5 million"],
    "dates": [
        *(
            None,
            "",
            "junk",
            "12:30:00",
            "2024-02-30",
            "2024-06-11 24:00:00",
            "2024-06-11 10:00",
        ),
        *(
            "2024-06-11 23:30:00-07:00",
            "2024-01-01T00:30:07+05:30",
            " 2024-03-01 ",
            "2024-01-31",
        ),
        *("2024-07-12T01:00:00.123456789Z", "2024-08-12 06:00:00-18:00"),
        "2024-06-11 09:00:00+18:01",
    ],
    "name": [
        *(
            None,
            "",
            "Mat",
            "mat",
            "Mat ",
            "!!!",
            'Tablet 10" Case',
            "Zorvo Steel Pan Red Large",
        ),
        *(
            "zorvo steel pan, red (large)",
            "Zorvo Steel Pan Red",
            "Zorvo Steel Pan Blue Large",
        ),
        *(f"Lamp {i}" for i in range(30)),
    ],
    "main_category": [None, "", "home", "home"],
    "sub_category": [None, "", "Pots, Pans", "Décor", "a/b" * 100],
    "image": [None, "", "Mat", *(f"https://img.example/{i}" for i in range(300))],
    "link": [None, "https://shop.example/a?b=c,d"],
    "ratings": _NUMBERS,
    "no_of_ratings": [*_NUMBERS, "2,417", "1,23,456", "GET"],
    "discount_price": _PRICES,
    "actual_price": _PRICES,
}
_TERMS = [
    *(
        (None, "x"),
        ("", "x"),
        (" ", "x"),
        ("sql", None),
        ("c++", "C++"),
        ("C++", "Systems"),
    ),
    *(
        (" power bi\xa0", "BI"),
        ("time", "Time"),
        ("paid time", "Time"),
        ("time off", "Leave"),
    ),
    *(
        ("-", "Dash"),
        ("401(k)", "Pension"),
        ("RÉSUMÉ", ""),
        ("\\E.*", "Pattern"),
        ("🚀", "Rocket"),
    ),
]


def _random_record(rng: random.Random, columns: Sequence[str]) -> dict:
    record = {name: rng.choice(_VALUES.get(name, _LABELS)) for name in columns}
    if "job_description" in record and rng.random() < 0.9:
        separator = rng.choice([" ", ", ", "\n", '"', "/"])
        record["job_description"] = separator.join(rng.sample(_PHRASES, 8))
    return record


def csv_text(rows: Sequence[Sequence[str | None]], **dialect) -> str:
    """Serialize rows to a CSV string."""
    buffer = io.StringIO()
    csv.writer(buffer, **{"lineterminator": "\n", **dialect}).writerows(rows)
    return buffer.getvalue()


def _files(rng: random.Random, columns: Sequence[str]) -> list[dict]:
    def make_rows(header: Sequence[str]) -> list[list]:
        records = (_random_record(rng, columns) for _ in range(12))
        return [
            list(header),
            *([record.get(name, "7") for name in header] for record in records),
        ]

    ragged = make_rows(columns)
    contents = [
        "",
        "\ufeff\n\r\n",
        csv_text([columns]),
        csv_text(make_rows(columns[1:-1])),
        csv_text(make_rows(["", *reversed(columns), "extra"]), lineterminator="\r\n"),
        "\ufeff" + csv_text(make_rows(columns), quoting=csv.QUOTE_ALL).rstrip("\n"),
        "\n"
        + csv_text(make_rows([name for name in columns if name != "location"]))
        + "\n\n",
        csv_text([ragged[0], ragged[1][:3], [*ragged[2], "", "x"], *ragged[3:]]),
    ]
    return [
        {"file_id": i * 7 - 15, "file_name": "../same.csv", "content": content}
        for i, content in enumerate(contents)
    ]


def _random_feed(rng: random.Random, columns: Sequence[str]) -> list[dict]:
    start = datetime(2025, 1, 1, tzinfo=UTC)
    records = [
        {
            "row_id": i * 2**40 - 5,
            "delivery": rng.randint(1, 4),
            "fetched_at": start + timedelta(hours=12 * rng.randrange(20)),
            **_random_record(rng, columns),
        }
        for i in range(150)
    ]
    return records + rng.sample(records, 20)


def make_edge_case_rows(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every table, with keys that do not collide with the provided sample data."""
    rng = random.Random(seed)

    def make_export_rows(columns: Sequence[str]) -> list[dict]:
        ids = rng.sample([*range(-200, 0), *range(2**50, 2**50 + 200)], 300)
        return [{"row_id": row_id, **_random_record(rng, columns)} for row_id in ids]

    return {
        "job_postings": make_export_rows(POSTINGS.columns),
        "product_listings": make_export_rows(PRODUCTS.columns),
        "posting_feed": _random_feed(rng, POSTINGS.columns),
        "product_feed": _random_feed(rng, PRODUCTS.columns),
        "posting_files": _files(rng, POSTINGS.columns),
        "product_files": _files(rng, PRODUCTS.columns),
        "skill_terms": [{"term": term, "skill": skill} for term, skill in _TERMS],
    }


def write_tables(
    output_dir: Path,
    sample_dir: Path,
    rows: Mapping[str, list[dict]],
    keep_given: bool = False,
) -> str:
    """Write each table with its schema from `sample_dir`, including sample rows if `keep_given`."""
    for name in TABLES:
        sample_table = pq.read_table(sample_dir / f"{name}.parquet")
        table = pa.Table.from_pylist(rows.get(name, []), sample_table.schema)
        output_table = pa.concat_tables([sample_table, table]) if keep_given else table
        pq.write_table(output_table, output_dir / f"{name}.parquet")
    return str(output_dir)
