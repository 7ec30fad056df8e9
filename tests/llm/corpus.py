"""Synthetic document builders and brute-force reference implementations shared by the operator tests."""

import random
import re
from collections import Counter

from tests.builders import make_df, collect_dicts

# Column names that the operators also use internally.
CONFLICTING_COLUMN_NAMES = (
    "row_key",
    "name",
    "size",
    "copies",
    "item",
    "kept",
    "score",
    "row",
)


def documents(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns whose names collide with the operators' own."""
    return (
        make_df(spark, schema, rows)
        .selectExpr("*", *(f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES))
        .repartition(3)
    )


def collect_multiset(df, *columns) -> Counter:
    """Collect the given columns as a Counter of row tuples."""
    return Counter(tuple(row.values()) for row in collect_dicts(df.select(*columns)))


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edited(text: str, seed: int, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = [f"edit{rng.randrange(20)}"] * rng.randrange(3)
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_components(ids: list, has_edge) -> list[tuple]:
    """Return (id, degree, minimum id in the connected component) for each row by comparing all pairs."""
    nodes = range(len(ids))
    neighbours = [[j for j in nodes if j != i and has_edge(i, j)] for i in nodes]
    component_ids = {}
    for root in sorted(nodes, key=lambda node: (ids[node] is None, ids[node])):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = ids[root]
                stack += neighbours[node]
    return [(ids[node], len(neighbours[node]), component_ids[node]) for node in nodes]
