"""Small synthetic corpora for the tests."""

import random

from caseledger.schemas import LONG, STRING, build_schema
from tests.support import make_df

DOCUMENT = build_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)


def prose(seed, n_words, alphabet="abcdefghilmnoprstu"):
    """Generate a reproducible text of ``n_words`` random words from ``alphabet``."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


def documents(spark, rows):
    """Build a documents DataFrame from dicts or plain texts; texts use their index as ``doc_id``."""
    records = [
        row if isinstance(row, dict) else {"doc_id": i, "text": row}
        for i, row in enumerate(rows)
    ]
    return make_df(spark, DOCUMENT, records)


def with_conflicting_columns(df, *names):
    """Add dummy columns whose names collide with those an operator uses."""
    return df.selectExpr("*", *(f"'clash' AS `{name}`" for name in names))


EDGE_CASE_DOCUMENTS = [
    {"doc_id": 1, "text": None, "lang": "aa", "source": "web"},
    {"doc_id": 2, "text": "", "lang": None, "source": None},
    {"doc_id": 3, "text": " \t\r\n\x0b\x0c", "lang": "aa", "source": "web"},
    {"doc_id": 4, "text": "123 ... 456", "lang": "aa", "source": "web"},
    {"doc_id": 5, "text": "Zoë 😀 日本語\x00 end <|endoftext|> ", "source": "books"},
    {"doc_id": 6, "text": prose(6, 40), "lang": "aa", "source": "web"},
    {"doc_id": 6, "text": prose(6, 40), "lang": "aa", "source": "web"},
    {"doc_id": 7, "text": prose(7, 60_000), "lang": "aa", "source": "books"},
    {"doc_id": 8, "text": "x" * 30_000, "lang": "aa", "source": "web"},
    {"doc_id": None, "text": prose(9, 40), "lang": "aa", "source": "web"},
    {"doc_id": None, "text": None},
    {"doc_id": -(2**63), "text": prose(10, 30), "lang": "aa", "source": "web"},
    {"doc_id": 2**63 - 1, "text": prose(10, 30), "lang": "aa", "source": "web"},
]
