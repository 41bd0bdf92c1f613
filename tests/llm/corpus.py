"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "row_key",
    "place",
    "key",
    "node",
    "copies",
    "size",
    "label",
    "identity",
    "unit",
    "turn",
    "a.b",
)

EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r"),
    (9004, "One"),
    (9005, "one"),
    (9006, "Ärger mit 漢字 und 🙂 ohne Trennung\x00 " * 3),
    (9007, "the same row twice, with words enough to fill a window of fifty bytes"),
    (9007, "the same row twice, with words enough to fill a window of fifty bytes"),
    (9007, "the same id as before, but with another text"),
    (None, "the same row twice, with words enough to fill a window of fifty bytes"),
    (None, "a text that has no id"),
    (-5, "x" * 3000),
    (2**62, "la " * 2000),
]


def generate_text(
    rng: random.Random, n_words: int, alphabet: str = "aeioulmnrst"
) -> str:
    """Generate sentences of random words, in which the short words recur."""
    words = (
        "".join(rng.choices(alphabet, k=rng.choice((1, 2, 2, 3, 3, 4, 6, 11))))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choices((" ", ", ", ". ", ".\n"), (40, 3, 3, 1))[0] for word in words
    ).strip()


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return ``text`` with ``n_edits`` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame with ``doc_id``, ``text``, the ``extra_schema`` columns and ``CONFLICTING_COLUMNS``."""
    return make_df(spark, f"doc_id long, text string{extra_schema}", rows).withColumns(
        {name: lit(name) for name in CONFLICTING_COLUMNS}
    )


def lower_bytes(text: str | None) -> bytes:
    return (text or "").encode().lower()


def split_words(text: str | None) -> list[bytes]:
    return re.findall(rb"[^\x20\x09-\x0D]+", lower_bytes(text))


def brute_force_components(ids: list, has_edge) -> list[tuple]:
    """Return (minimum ID in the connected component, degree) for each row. ``has_edge`` takes two row indices."""
    neighbors = [
        [b for b in range(len(ids)) if a != b and has_edge(a, b)]
        for a in range(len(ids))
    ]
    result = []
    for node in range(len(ids)):
        visited, frontier = {node}, [node]
        while frontier:
            frontier = list({b for a in frontier for b in neighbors[a]} - visited)
            visited.update(frontier)
        result.append(
            (
                min((ids[a] for a in visited if ids[a] is not None), default=None),
                len(neighbors[node]),
            )
        )
    return result
