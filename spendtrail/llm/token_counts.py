"""Incremental token counting that avoids re-encoding whole documents after edits.

Each document has a segment tree whose leaves are consecutive chunks aligned to pre-token
boundaries. Every node stores its subtree's character and token counts, so the root holds the
document totals. Edits are located by descending the character sums. Only leaves that overlap an
edit, plus one character of context on each side, are re-encoded, and their ancestors are updated.
"""

import base64
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import from_arrow_schema

from spendtrail.llm.runtime import iter_strings, ship_package
from spendtrail.primitives.keyed import skew_join

# Pre-tokenization regex used with byte-level BPE rank files.
PRE_TOKEN_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Pre-token boundaries that depend only on the two adjacent characters.
_SAFE_BOUNDARY_PATTERN = re.compile(r"(?<=\S)[ \t\r\n]|(?<=[^\W_])[!-/:-@、。，！？]")
_TREE_SCHEMA = pa.schema(
    {
        "text": pa.string(),
        "char_sums": pa.list_(pa.int32()),
        "token_sums": pa.list_(pa.int32()),
        "n_tokens": pa.int64(),
        "token_change": pa.int64(),
        "n_chars_encoded": pa.int64(),
    }
)


class Edit(NamedTuple):
    """An edit that replaces the code points in ``[start, end)`` with ``replacement``."""

    start: int
    end: int
    replacement: str


class Leaf(NamedTuple):
    """Character and token counts for a chunk of complete pre-tokens."""

    chars: int = 0
    tokens: int = 0


class TokenCounter:
    """Splits text into leaves and counts their tokens using a local ``.tiktoken`` rank file.

    A leaf ends at the first safe pre-token boundary after ``leaf_chars`` characters. Smaller leaves
    make edits cheaper but trees larger.
    """

    def __init__(self, path: str, leaf_chars: int = 128):
        self._rank_file = Path(path).read_bytes()
        self._leaf_chars = max(leaf_chars, 1)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        lines = (line.rpartition(b" ") for line in self._rank_file.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, _, rank in lines}
        return tiktoken.Encoding(
            "", pat_str=PRE_TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def leaves(self, text: str) -> list[Leaf]:
        """Split text into leaves, merging a short remainder into the last one to absorb edits."""
        encode = self._encoding.encode_ordinary
        size = self._leaf_chars
        leaves, start = [], 0
        while start < len(text):
            boundary = _SAFE_BOUNDARY_PATTERN.search(
                text, start + size, len(text) - size + 1
            )
            end = boundary.start() if boundary else len(text)
            leaves.append(Leaf(end - start, len(encode(text[start:end]))))
            start = end
        return leaves


@dataclass
class SegmentTree:
    """Subtree sums in heap order: the root is at index 1 and leaves fill the second half."""

    chars: list[int]
    tokens: list[int]

    @classmethod
    def over(cls, leaves: list[Leaf]) -> "SegmentTree":
        """Build a tree from ``leaves``, padding with empty leaves to a power of two."""
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        nodes = [Leaf()] * capacity + leaves + [Leaf()] * (capacity - len(leaves))
        chars, tokens = map(list, zip(*nodes))
        for node in range(capacity - 1, 0, -1):
            chars[node] = chars[2 * node] + chars[2 * node + 1]
            tokens[node] = tokens[2 * node] + tokens[2 * node + 1]
        return cls(chars, tokens)

    @property
    def first_leaf(self) -> int:
        """Index of the leftmost leaf."""
        return len(self.chars) // 2

    def locate(self, position: int) -> tuple[int, int]:
        """Return the leaf index and start offset for ``position``, clamped to the text bounds."""
        position = min(max(position, 0), self.chars[1] - 1)
        node, start = 1, 0
        while node < self.first_leaf:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node, start

    def put(self, node: int, leaf: Leaf) -> None:
        """Replace a leaf and update the sums on its path to the root."""
        char_delta = leaf.chars - self.chars[node]
        token_delta = leaf.tokens - self.tokens[node]
        while node:
            self.chars[node] += char_delta
            self.tokens[node] += token_delta
            node //= 2

    def widened(self, insertions: dict[int, list[Leaf]]) -> "SegmentTree":
        """Return a new tree with leaves inserted after the given nodes, without re-encoding."""
        leaves = []
        for node in range(self.first_leaf, len(self.chars)):
            leaves += [
                Leaf(self.chars[node], self.tokens[node]),
                *insertions.get(node, ()),
            ]
        return SegmentTree.over([leaf for leaf in leaves if leaf.chars])


@dataclass
class _Region:
    """A contiguous range of leaves, with its character span and the edits that affect it."""

    first: int
    last: int
    start: int
    end: int
    edits: list[Edit] = field(default_factory=list)


def _normalise_edits(edits: Iterable[dict | None], text_length: int) -> Iterator[Edit]:
    """Deduplicate and sort edits, clamping them to be in bounds and non-overlapping."""
    unique_edits = {
        Edit(edit["start"], edit["start"] if edit["end"] is None else edit["end"], text)
        for edit in edits
        if edit and edit["start"] is not None
        for text in [edit["replacement"] or ""]
    }
    cursor = 0
    for start, end, replacement in sorted(unique_edits):
        start = min(max(start, cursor), text_length)
        cursor = min(max(end, start), text_length)
        yield Edit(start, cursor, replacement)


def _splice_text(text: str, start: int, end: int, edits: Iterable[Edit]) -> str:
    parts = []
    for edit in edits:
        parts += text[start : edit.start], edit.replacement
        start = edit.end
    return "".join([*parts, text[start:end]])


def _find_dirty_regions(tree: SegmentTree, edits: Iterable[Edit]) -> list[_Region]:
    """Find the regions to re-encode, adding context so their boundary characters stay unchanged."""
    regions: list[_Region] = []
    for edit in edits:
        (first, start), (last, last_start) = tree.locate(edit.start - 1), tree.locate(
            edit.end
        )
        if not regions or first > regions[-1].last:
            regions.append(_Region(first, last, start, start))
        regions[-1].last, regions[-1].end = last, last_start + tree.chars[last]
        regions[-1].edits.append(edit)
    return regions


def _apply_document_edits(
    counter: TokenCounter, text: str, tree: SegmentTree, edits: list[Edit]
) -> tuple:
    n_tokens_before = tree.tokens[1]
    n_chars_encoded = 0
    overflow = {}
    for region in _find_dirty_regions(tree, edits):
        edited_text = _splice_text(text, region.start, region.end, region.edits)
        n_chars_encoded += len(edited_text)
        leaves = iter(counter.leaves(edited_text))
        for node in range(region.first, region.last + 1):
            tree.put(node, next(leaves, Leaf()))
        if extra_leaves := list(leaves):
            overflow[region.last] = extra_leaves
    tree = tree.widened(overflow) if overflow else tree
    return _to_tree_row(
        _splice_text(text, 0, len(text), edits), tree, n_tokens_before, n_chars_encoded
    )


def _to_tree_row(
    text: str, tree: SegmentTree, n_tokens_before: int, n_chars_encoded: int
) -> tuple:
    return (
        text,
        tree.chars,
        tree.tokens,
        tree.tokens[1],
        tree.tokens[1] - n_tokens_before,
        n_chars_encoded,
    )


def _build_tree_rows(counter: TokenCounter, batch: pa.RecordBatch) -> Iterator[tuple]:
    for text in iter_strings(batch["text"]):
        yield _to_tree_row(text, SegmentTree.over(counter.leaves(text)), 0, len(text))


def _edit_tree_rows(counter: TokenCounter, batch: pa.RecordBatch) -> Iterator[tuple]:
    sums = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("char_sums", "token_sums")
    )
    for text, edits, chars, tokens in zip(
        iter_strings(batch["text"]), batch["edits"], *sums
    ):
        tree = SegmentTree(chars.tolist(), tokens.tolist())
        yield _apply_document_edits(
            counter, text, tree, list(_normalise_edits(edits.as_py() or (), len(text)))
        )


def _map_to_trees(df: DataFrame, counter: TokenCounter, batch_to_rows) -> DataFrame:
    ship_package(df.sparkSession)
    broadcast_counter = df.sparkSession.sparkContext.broadcast(counter)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            columns = map(
                pa.array,
                zip(*batch_to_rows(broadcast_counter.value, batch)),
                _TREE_SCHEMA.types,
            )
            yield pa.record_batch(
                [batch["doc_id"], *columns], ["doc_id", *_TREE_SCHEMA.names]
            )

    schema = StructType([df.schema["doc_id"], *from_arrow_schema(_TREE_SCHEMA)])
    return df.mapInArrow(process_batches, schema)


def build_trees(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Tokenize each ``(doc_id, text)`` row once and build a segment tree for incremental updates.

    The output has ``doc_id``, ``text``, the tree (``char_sums`` and ``token_sums``), ``n_tokens``,
    and metrics for the latest operation (``token_change`` and ``n_chars_encoded``). Other columns
    are dropped. Returns one row per input row, including duplicates. Null text becomes an empty
    string with zero tokens. Special token strings are encoded as ordinary text. Trees grow with
    the text, with no length limit. Empty input returns an empty DataFrame.
    """
    return _map_to_trees(docs.select("doc_id", "text"), counter, _build_tree_rows)


def attach_edits(trees: DataFrame, edits: DataFrame) -> DataFrame:
    """Join ``(doc_id, start, end, replacement)`` rows to their trees as an ``edits`` array column.

    Edits are deduplicated before the shuffle. Edits with unmatched or null ids are ignored.
    """
    edits_by_doc = edits.groupBy("doc_id").agg(
        F.collect_set(F.struct(*Edit._fields)).alias("edits")
    )
    return skew_join(trees.drop("edits"), edits_by_doc, ["doc_id"], "left")


def apply_edits(trees: DataFrame, counter: TokenCounter) -> DataFrame:
    """Apply each row's ``edits`` array and return updated trees in the ``build_trees`` schema.

    Offsets are code point positions in the text before this call. Edits are deduplicated and
    applied in ``(start, end, replacement)`` order. Overlapping or out-of-bounds edits are clamped
    to the remaining text. An edit with a null start is ignored, a null end means an insertion, and
    a null replacement means a deletion.
    """
    input_df = trees.select("doc_id", "text", "char_sums", "token_sums", "edits")
    return _map_to_trees(input_df, counter, _edit_tree_rows)
