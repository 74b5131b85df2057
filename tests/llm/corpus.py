"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

PYTHON_OPERATOR_PATTERN = re.compile("Python|Pandas|Arrow")

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' output and intermediate columns.
_CONFLICTING_COLUMNS = (
    "n rank key hash size node root group words position start window cuts doc row record place count shingle "
    "score lang_pred piece_ids licenses license_matches shard slot kept n_hit first a.b"
).split()


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    *extra_rows: tuple[int | None, str | None],
) -> DataFrame:
    """Build a DataFrame of ``texts`` with sequential IDs from 0, followed by ``extra_rows`` with explicit IDs."""
    return make_df(spark, "doc_id BIGINT, text STRING", *enumerate(texts), *extra_rows)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("extra") for name in _CONFLICTING_COLUMNS})


def generate_text(seed: int, n_words: int) -> str:
    """Generate text from random words. Different seeds give texts with no word sequence in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Return the text with ``n_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    root_by_node = {node: node for node in nodes}
    for src, dst in edges:
        min_root, max_root = sorted((root_by_node[src], root_by_node[dst]))
        if min_root != max_root:
            root_by_node = {
                node: min_root if root == max_root else root
                for node, root in root_by_node.items()
            }
    return root_by_node
