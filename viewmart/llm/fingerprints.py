"""Document fingerprinting with Merkle trees.

A text is parsed into a tree of sections, paragraphs and sentences, and each node's digest is computed from its
children's digests. The root is the fingerprint: two texts share it if and only if they are equal. If they differ,
traversing only the subtrees with mismatched digests locates the edits without scanning the rest.

A paragraph is one line. A section ends at a blank line or at a content-defined boundary chosen by the paragraph's
digest (about every eight paragraphs), so an insertion does not shift later section boundaries.
"""

import re
from collections import Counter
from hashlib import blake2b
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from viewmart.llm.texts import map_texts, to_python_strings, iter_text_slices
from viewmart.workspace import ship_package

_PARAGRAPH = re.compile(r"[^\n]+\n?|\n")
_SENTENCE = re.compile(r"[^.!?。]+[.!?。]*\s*|[.!?。]+\s*")
_SECTION_PARAGRAPHS = 8

_SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_VERSION_DIFF_TYPE = pa.struct(
    {
        "fingerprint": pa.string(),
        "likeness": pa.float64(),
        "removed": _SPANS_TYPE,
        "added": _SPANS_TYPE,
    }
)


class MerkleLevel(NamedTuple):
    """Node ``digests`` for one tree level. Node ``i`` spans ``bounds[i]`` to ``bounds[i + 1]`` of the level below."""

    digests: list[bytes]
    bounds: list[int]


class TextDiff(NamedTuple):
    """The diff from a base text to another version, identified by its ``fingerprint``.

    ``removed`` holds the code point spans found only in the base text, and ``added`` those only in the other.
    ``likeness`` is the fraction of both texts outside these spans. Moving a subtree does not count as an edit.
    """

    fingerprint: str
    likeness: float
    removed: list[tuple[int, int]]
    added: list[tuple[int, int]]


class MerkleTree:
    """Merkle tree of a text, with four ``levels``: root, sections, paragraphs and sentences."""

    def __init__(self, text: str):
        lines = _PARAGRAPH.findall(text)
        sentences_by_line = list(map(_SENTENCE.findall, lines))
        sentences = [sentence for line in sentences_by_line for sentence in line]
        leaves = MerkleLevel(
            [blake2b(s.encode()).digest() for s in sentences],
            [0, *accumulate(map(len, sentences))],
        )
        paragraphs = _build_parent_level(
            leaves, [0, *accumulate(map(len, sentences_by_line))]
        )
        section_breaks = [
            line_number
            for line_number, (line, digest) in enumerate(
                zip(lines[:-1], paragraphs.digests[:-1], strict=True), 1
            )
            if line.isspace() or digest[0] % _SECTION_PARAGRAPHS == 0
        ]
        sections = _build_parent_level(paragraphs, [0, *section_breaks, len(lines)])
        self.levels = [
            _build_parent_level(sections, [0, len(sections.digests)]),
            sections,
            paragraphs,
            leaves,
        ]
        self.length = len(text)

    @property
    def fingerprint(self) -> str:
        return self.levels[0].digests[0][:32].hex()

    def compare(self, other: "MerkleTree") -> TextDiff:
        """Diff two trees by descending into the subtrees that have no match in the other tree."""
        removed, added = [(0, 1)], [(0, 1)]
        for level, other_level in zip(self.levels, other.levels, strict=True):
            removed, added = _find_unmatched_spans(
                level, removed, other_level, added
            ), _find_unmatched_spans(other_level, added, level, removed)
        n_changed = sum(end - start for start, end in removed + added)
        return TextDiff(
            other.fingerprint,
            1 - n_changed / max(self.length + other.length, 1),
            removed,
            added,
        )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the ``fingerprint`` of its full text. Null text is treated as empty."""

    def compute_fingerprints(texts: pa.Array) -> dict:
        return {
            "fingerprint": [
                MerkleTree(text).fingerprint for text in to_python_strings(texts)
            ]
        }

    return map_texts(docs, compute_fingerprints, "fingerprint string")


def compare_versions(spark: SparkSession, text: Column, **versions: Column) -> Column:
    """Return a struct with the ``fingerprint`` of ``text`` and a named ``TextDiff`` field for each of ``versions``.

    Null text is treated as empty, and two empty texts have a ``likeness`` of 1. Rows are compared independently.
    """
    field_names = ["fingerprint", *versions]
    result_type = pa.struct(
        zip(
            field_names,
            [pa.string(), *[_VERSION_DIFF_TYPE] * len(versions)],
            strict=True,
        )
    )

    def compare(*columns: pa.Array) -> pa.Array:
        chunks = []
        for row_slice in iter_text_slices(columns[0]):
            trees = (
                map(MerkleTree, texts)
                for texts in zip(
                    *(to_python_strings(c[row_slice]) for c in columns), strict=True
                )
            )
            chunks.append(
                pa.array(
                    [
                        (tree.fingerprint, *map(tree.compare, version_trees))
                        for tree, *version_trees in trees
                    ],
                    result_type,
                )
            )
        return pa.concat_arrays(chunks)

    ship_package(spark)
    return arrow_udf(compare, from_arrow_type(result_type))(
        *[c.cast("string") for c in (text, *versions.values())]
    )


def _build_parent_level(children: MerkleLevel, bounds: list[int]) -> MerkleLevel:
    """Hash each span of children, prefixing a byte that is invalid in UTF-8 for domain separation from leaves."""
    spans = zip(bounds, bounds[1:], strict=False)
    return MerkleLevel(
        [
            blake2b(b"\xff" + b"".join(children.digests[start:end])).digest()
            for start, end in spans
        ],
        bounds,
    )


def _find_unmatched_spans(
    level: MerkleLevel, spans: list, other_level: MerkleLevel, other_spans: list
) -> list[tuple[int, int]]:
    """Return the child spans of the nodes in ``spans`` that have no one-to-one match in ``other_spans``."""
    remaining_counts = Counter()
    for start, end in other_spans:
        remaining_counts.update(other_level.digests[start:end])
    child_spans = []
    for start, end in spans:
        for node in [
            node
            for node in range(start, end)
            if level.digests[node] in remaining_counts
        ]:
            if remaining_counts[level.digests[node]]:
                remaining_counts[level.digests[node]] -= 1
                child_spans.append((level.bounds[start], level.bounds[node]))
                start = node + 1
        child_spans.append((level.bounds[start], level.bounds[end]))
    return [(start, end) for start, end in child_spans if start < end]
