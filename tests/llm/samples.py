"""Synthetic documents and reference implementations shared across tests."""

from __future__ import annotations

import random
from collections import Counter

import pyarrow as pa

SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)

COLLIDING_COLUMN_NAMES = """
    row row_key kept score size digest salt suspect fingerprint host path words word draw copies
    threshold epochs source_key group_size length offset piece n_tokens _page _salt odd.name
""".split()

_SYLLABLES = "ba ren tol mi sha ven dor ik lu pra es not".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = (
        " ".join(words[i : i + 9]).capitalize() for i in range(0, num_words, 9)
    )
    return ". ".join(sentences) + "."


EDGE_CASE_ROWS = [
    (1, generate_text(1), "en", "web"),
    (2, generate_text(1), "en", "books"),
    (3, None, "en", "web"),
    (4, "", None, None),
    (5, " \t\n", "de", ""),
    (6, generate_text(6, 40_000), "de", "books"),
    (7, generate_text(7), "en", None),
    (7, generate_text(7), "en", None),
    (8, generate_text(8), None, "web"),
    (8, generate_text(9), "en", "web"),
    (None, generate_text(1), "en", "web"),
    (None, generate_text(10), "de", "web"),
    (-9, "Ünï\u0301 😀 İ ẞ\x00\xa0Two\x0bWords\x1c", "de", "Ω"),
]


def documents(spark, rows, partitions: int = 3):
    """Build a documents DataFrame from (doc_id, text) or (doc_id, text, lang, source) tuples."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).coalesce(partitions)


def make_numbered_documents(spark, texts):
    return documents(spark, list(enumerate(texts)))


def row_multiset(df, *columns) -> Counter:
    """Count the occurrences of each row in ``df``, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def find_connected_components(nodes, edges) -> set[frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return set(components.values())
