"""Small test corpora of synthetic text in artificial languages."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ba be bo da de do ga go na no ma mo".split(),
    "bb": "ski stri pfi ich tz kri sch lit wir zig".split(),
    "cc": "é eau ou qué çon ille eux è oi aux".split(),
    "dd": "да не ко ро ли за ми ту же шо".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row text_hash node kept count starts ends cut shingle label n size draw cell copies "
    "score statistics verdict digest payload page vector _salt _block"
).split()

# Two distinct words that collide under `TokenizedTexts.hashes`.
HASH_COLLISION_PAIR = ("jntxbqdvz9999797", "fpwkikkkcob2b3l3")

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_DOCUMENT_TYPES = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)


class Doc(NamedTuple):
    doc_id: int | None
    text: str | None
    lang: str | None = "aa"
    source: str | None = "web"


def words(seed, count, lang="aa"):
    """Generate synthetic words, deterministic for a given seed."""
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def generate_text(seed, count, lang="aa"):
    return " ".join(words(seed, count, lang))


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def split(text):
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def edge_case_documents():
    """Return documents with nulls in each column, empty or huge texts, and duplicate rows and IDs."""
    duplicate_doc = Doc(905, generate_text("twice", 40))
    return [
        Doc(900, None),
        Doc(901, ""),
        Doc(902, " \t\r\n\x0b\x0c ", source=None),
        Doc(903, generate_text("long", 330_000)),
        Doc(904, "x" * 70_000, lang=None),
        duplicate_doc,
        duplicate_doc,
        Doc(906, generate_text("one of two", 30), source=None),
        Doc(906, generate_text("two of two", 30)),
        Doc(None, generate_text("no id", 30)),
        Doc(None, duplicate_doc.text),
        Doc(None, None, None, None),
        Doc(-7, "ÉCOLE Straße İ 漢字 \x00 \x1c 🙂 a b", lang=None, source="Web"),
        Doc(2**63 - 1, "12 + 34 = 46 — 🙂"),
    ]


def with_conflicting_columns(df):
    """Add any missing `CONFLICTING_COLUMNS`, a column whose name needs quoting, and a map column."""
    extra = {
        name: F.lit(f"own {name}")
        for name in CONFLICTING_COLUMNS
        if name not in df.columns
    }
    return df.withColumns(
        extra | {"a.b c": F.lit(1), "tags": F.create_map(F.lit("k"), F.lit(1))}
    )


def make_documents_df(spark, docs):
    """Build a documents DataFrame with `n_chars` and conflicting columns, in up to 3 partitions."""
    table = pa.Table.from_pylist([doc._asdict() for doc in docs], _DOCUMENT_TYPES)
    df = spark.createDataFrame(table).coalesce(3)
    return with_conflicting_columns(
        df.withColumn("n_chars", F.length("text").cast("long"))
    )


def collect_multiset(df, *columns):
    """Collect the given columns (all by default) as a multiset of row tuples."""
    return Counter(map(tuple, df.select(*(columns or ["*"])).collect()))


def reference_components(num_nodes, edges):
    """Return each node's connected component as a set of nodes."""
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            for node in merged:
                components[node] = merged
    return components


def smallest(ids):
    return min((value for value in ids if value is not None), default=None)
