"""Helpers for testing with small synthetic corpora."""

import random
import re
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from rolescout.operators.bounded import local_table

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "id",
    "row",
    "rank",
    "size",
    "words",
    "terms",
    "label",
    "score",
    "document",
    "removed",
    "slot",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "!!!",
    "!!!",
    "?",
    "one",
    "One.",
    "Ünï çödé 日本語 🙂 x\x00y",
    "a" * 3000,
    "ab " * 900,
]


def random_words(seed: Hashable, count: int) -> list[str]:
    """Generate random words with enough variety that different seeds do not share a shingle."""
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghé", k=rng.randint(3, 8))) for _ in range(count)
    ]


def random_text(seed: Hashable, count: int) -> str:
    return " ".join(random_words(seed, count))


def replace_random_words(
    words: Sequence[str], seed: Hashable, n_replacements: int
) -> list[str]:
    positions = random.Random(str(seed)).sample(range(len(words)), n_replacements)
    return [
        f"edit{seed}x{i}" if i in positions else word for i, word in enumerate(words)
    ]


def make_corpus(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence[str | None]
) -> DataFrame:
    """Build a corpus with IDs starting at 0, plus extra rows and columns that must not affect any operator.

    The first document appears twice, and a third time with null text. One row has a null ID.
    """
    rows = list(zip(range(len(texts)), texts, *columns.values(), strict=True))
    if rows:
        rows += [rows[0], (0, None, *rows[0][2:]), (None, *rows[-1][1:])]
    docs = local_table(
        spark,
        rows,
        ", ".join(
            ["doc_id long", "text string", *(f"{name} string" for name in columns)]
        ),
    )
    return docs.withColumns(
        {name: create_map(lit(name), "doc_id") for name in CLASHING_COLUMNS}
    ).repartition(3)


def collect_by_doc_id(df: DataFrame) -> list:
    """Collect rows sorted by ``doc_id``, asserting that the IDs are unique and consecutive from 0."""
    rows = sorted(df.collect(), key=lambda row: row.doc_id)
    assert [row.doc_id for row in rows] == list(range(len(rows)))
    return rows


def count_shuffled_rows(plans: Iterable[str]) -> float:
    return sum(
        map(float, re.findall(r"ShuffleQueryStage .*rowCount=([^)]+)", "".join(plans)))
    )


def count_shuffled_bytes(plans: Iterable[str]) -> float:
    sizes = re.findall(
        r"ShuffleQueryStage .*sizeInBytes=([\d.]+) (\w+)", "".join(plans)
    )
    return sum(
        float(size) * 1024 ** ("B", "KiB", "MiB", "GiB").index(unit)
        for size, unit in sizes
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def windows(items: Sequence, width: int) -> list[tuple]:
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


def reference_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    neighbours, component_ids = defaultdict(set), {}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return component_ids
