"""A small, fully synthetic corpus covering every edge case the operators define."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from tests.support import table

SCHEMA = "doc_id LONG, text STRING, source STRING"

_SYLLABLES = ("ka", "lo", "mi", "ren", "tu", "vé", "sol", "ña", "Ör", "pim", "da", "qu")


def generate_prose(seed: int, n_words: int) -> str:
    """Generate deterministic synthetic text in eight-word sentences."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return " ".join(
        " ".join(tokens[i : i + 8]).capitalize() + "." for i in range(0, n_words, 8)
    )


def replace_words(text: str, *positions: int) -> str:
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"x{i}" if i in positions else word for i, word in enumerate(text.split(" "))
    )


PASSAGE = generate_prose(1, 60)
ARTICLE = generate_prose(2, 900)
FOOTER = generate_prose(3, 14)
ROWS = [
    (0, None, "web"),
    (1, "", None),
    (2, " \t\r\n\x0b\x0c", "web"),
    (3, "Word", "books"),
    (4, ARTICLE, "web"),
    (5, ARTICLE.replace("k", "K"), "Wiki"),
    (6, replace_words(ARTICLE, 450), "web"),
    (-7, f"{generate_prose(4, 30)}\n{PASSAGE}\n{FOOTER}", "books"),
    (
        8,
        f"{PASSAGE.replace(' ', '  ')} {generate_prose(5, 20)}\r\n\n{FOOTER}\n{FOOTER}",
        "éte",
    ),
    (9, "😀 漢字 non\xa0breaking\x85 İstanbul ǅ \x00 " * 6, None),
    (10, "echo " * 400, "web"),
    (11, "echo " * 20 + "y" * 5000, "web"),
    (12, generate_prose(6, 6000), "books"),
    (1 << 40, replace_words(PASSAGE, 20, 33), "web"),
    *[
        (20 + n, f"{generate_prose(20 + n, 25)} {PASSAGE}\n{FOOTER}", "web")
        for n in range(20)
    ],
]
# Rows with duplicate or null IDs, which would violate a primary key constraint.
_INVALID_KEY_ROWS = [
    ROWS[4],
    ROWS[8],
    (8, generate_prose(7, 40), "web"),
    (None, PASSAGE, "web"),
    (None, None, None),
]
ALL_ROWS = ROWS + _INVALID_KEY_ROWS
# Names that collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "_document",
    "_found",
    "_Row",
    "a.b`c",
    "anchor",
    "clean_text",
    "copies",
    "document",
    "fingerprint",
    "group",
    "items",
    "Kept",
    "kept_text",
    "label",
    "n_tokens",
    "n_words",
    "number",
    "removed_lines",
    "repeats",
    "rest",
    "row",
    "score",
    "shard",
    "size",
    "spans",
    "version",
)


def make_documents(spark: SparkSession, rows: Iterable[tuple] = ALL_ROWS) -> DataFrame:
    return table(spark, SCHEMA, *rows).repartition(3)


def documents_from_texts(spark: SparkSession, *texts: str | None) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return table(spark, "doc_id LONG, text STRING", *enumerate(texts))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def as_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row for order-independent comparison."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def roots(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive set merging."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}
