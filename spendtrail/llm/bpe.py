"""Byte-pair encoding (BPE) and decoding with the vocabulary of a ``tokenizers`` JSON file.

Merges are vectorised across words. Each task concatenates the distinct words in its partition and
indexes every adjacent pair by merge rank. Merges are then applied in ascending rank order, each at
all of its positions at once, and only the position lists of neighbouring pairs are updated. Words
are split by the file's own normaliser and pre-tokenizer, so Unicode handling matches exactly.
"""

import heapq
import json
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType
from tokenizers import Tokenizer

from spendtrail.llm.runtime import iter_strings, release_memory, ship_package

# Unicode's White_Space characters.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Words never span a non-whitespace to whitespace boundary, so chunks can be encoded independently.
_CHUNK_PATTERN = re.compile(f"[{_SPACE}]*+[^{_SPACE}]++|[{_SPACE}]++")
# Partitions are indexed in blocks, with these soft limits on distinct chunks and bytes per block.
_BLOCK_CHUNKS = 250_000
_BLOCK_BYTES = 32 << 20
_CUT_AT_ONCE = 1 << 15
_FILED_AT_ONCE = 1 << 17
_PUNCTUATION = ".,;:!?"
_END_OF_CYRILLIC = 0x530
_SENTINEL = -1
_TOKEN_IDS_TYPE = ArrayType(IntegerType())


def _build_byte_decoder() -> dict[str, int]:
    """Map byte-level characters to bytes. Non-printable bytes use code points from U+0100."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = sorted(set(range(256)) - set(printable))
    return {chr(byte): byte for byte in printable} | {
        chr(256 + i): b for i, b in enumerate(others)
    }


def _build_list_array(
    lengths: Iterable[int], values: np.ndarray | pa.Array
) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.cumsum([0, *lengths], dtype=np.int32), values)


def _gather_and_concat(parts: pa.ListArray, choices: pa.ListArray) -> pa.ListArray:
    """Concatenate the ``parts`` selected by each list of indices in ``choices``."""
    gathered = parts.take(choices.flatten())
    return pa.ListArray.from_arrays(
        gathered.offsets.take(choices.offsets), gathered.values
    )


class _DictionaryEncoder:
    """Assigns integer codes to strings in order of first appearance.

    The ``distinct`` strings are stored in Arrow. Python objects would use several times the
    memory, and the worker does not reclaim that memory when they are freed.
    """

    def __init__(self):
        self.distinct = pa.array([], pa.large_string())

    def add(self, groups: Iterable[list[str]]) -> pa.ListArray:
        """Return the codes for each group of strings. Previously added strings keep their codes."""
        index_by_string = defaultdict(count().__next__)
        indices, lengths = [], []
        for group in groups:
            indices += map(index_by_string.__getitem__, group)
            lengths.append(len(group))
        incoming = pa.array(list(index_by_string), pa.large_string())
        # Hash the incoming strings rather than the existing ones to keep the hash table small.
        matches = pc.index_in(self.distinct, incoming).fill_null(_SENTINEL).to_numpy()
        codes = np.full(len(incoming), _SENTINEL, np.int32)
        codes[matches[matches != _SENTINEL]] = np.flatnonzero(matches != _SENTINEL)
        unseen = np.flatnonzero(codes == _SENTINEL)
        codes[unseen] = len(self.distinct) + np.arange(len(unseen))
        self.distinct = pa.concat_arrays([self.distinct, incoming.take(unseen)])
        return _build_list_array(lengths, codes[np.array(indices, np.int32)])


class MergeTable:
    """BPE merge rules as ``(left_id, right_id, merged_id)``, indexed by rank."""

    def __init__(self, rules: Sequence[tuple[int, int, int]]):
        self.rules = np.array(rules, np.int64).reshape(-1, 3)
        pairs = self.rules[:, 0] << 32 | self.rules[:, 1]
        order = np.argsort(pairs, kind="stable")
        self._pairs = np.append(pairs[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, _SENTINEL).astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or -1 if the pair has no merge rule."""
        pairs = left.astype(np.int64) << 32 | right
        indices = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[indices] == pairs, self._ranks[indices], _SENTINEL)


class PairIndex:
    """A linked list of all words' symbols, with an index of the positions of mergeable pairs.

    ``symbols`` must have a -1 separator at the start and after each word.
    """

    def __init__(self, symbols: np.ndarray, merges: MergeTable):
        self._symbols = symbols
        self._merges = merges
        self._alive = np.ones(len(symbols), bool)
        self._next = np.arange(1, len(symbols) + 1, dtype=np.int32)
        self._previous = self._next - 2
        # Packed int32. Most appends are only a few positions, far smaller than an array header.
        self._positions: dict[int, bytearray] = {}
        self._active: list[int] = []
        for start in range(0, len(symbols), _FILED_AT_ONCE):
            offsets = np.flatnonzero(
                symbols[start : start + _FILED_AT_ONCE] != _SENTINEL
            )
            self._file((start + offsets).astype(np.int32))

    def _file(self, positions: np.ndarray) -> None:
        """Index each position under the rank of the pair that currently starts there."""
        ranks = self._merges.ranks(
            self._symbols[positions], self._symbols[self._next[positions]]
        )
        order = ranks.argsort()[np.count_nonzero(ranks == _SENTINEL) :]
        if not len(order):
            return
        ranks = ranks[order]
        packed = memoryview(positions[order])
        starts = [0, *((ranks[1:] != ranks[:-1]).nonzero()[0] + 1).tolist()]
        for rank, start, end in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None]
        ):
            if rank not in self._positions:
                self._positions[rank] = bytearray()
                heapq.heappush(self._active, rank)
            self._positions[rank] += packed[start:end]

    def _apply(self, rank: int) -> None:
        left, right, merged = self._merges.rules[rank].tolist()
        pos = np.frombuffer(self._positions.pop(rank), np.int32)
        # Skip stale entries: positions stay indexed after a neighbouring merge invalidates them.
        pos = pos[
            (self._symbols[pos] == left) & (self._symbols[self._next[pos]] == right)
        ]
        if not len(pos):
            return
        if left == right:
            pos = self._every_other(np.sort(pos))
        removed = self._next[pos]
        next_pos = self._next[removed]
        self._symbols[pos], self._symbols[removed], self._alive[removed] = (
            merged,
            _SENTINEL,
            False,
        )
        # When two merges are adjacent, the left one already indexes the pair between them.
        prev_pos = self._previous[pos]
        prev_pos = prev_pos[self._alive[prev_pos]]
        self._next[pos], self._previous[next_pos] = next_pos, pos
        self._file(np.concatenate([prev_pos, pos]))

    def _every_other(self, at: np.ndarray) -> np.ndarray:
        """Keep the first, third, etc. position in each run of overlapping pairs, e.g. ``aaaaa``."""
        indices = np.arange(len(at))
        is_run_start = np.append(True, self._next[at[:-1]] != at[1:])
        return at[(indices - np.maximum.accumulate(indices * is_run_start)) % 2 == 0]

    def merged_words(self) -> pa.ListArray:
        """Apply all pending merges, lowest rank first, and return each word's token ids."""
        while self._active:
            self._apply(heapq.heappop(self._active))
        symbols = self._symbols[self._alive]
        separators = np.flatnonzero(symbols == _SENTINEL)
        offsets = (separators - np.arange(len(separators))).astype(np.int32)
        return pa.ListArray.from_arrays(offsets, symbols[symbols != _SENTINEL])


class BpeTokenizer:
    """A byte-level BPE tokenizer with an optional end-of-word suffix, loaded from a local file."""

    def __init__(self, path: str):
        tokenizer = Tokenizer.from_file(path)
        spec = json.loads(tokenizer.to_str())
        self._refuse_unsupported(spec)
        model = spec["model"]
        vocab = spec["model"]["vocab"]
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer
        self._merges = MergeTable(
            [(vocab[a], vocab[b], vocab[a + b]) for a, b in model["merges"]]
        )

        # Words use the byte-level alphabet. Each added token gets its own placeholder character.
        byte_decoder = _build_byte_decoder()
        suffix = model["end_of_word_suffix"] or ""
        added_tokens = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._letters = {
            content: chr(512 + i) for i, content in enumerate(added_tokens)
        }
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._inner_and_final = np.full(
            (512 + len(added_tokens), 2), _SENTINEL, np.int32
        )
        for symbol in byte_decoder:
            self._inner_and_final[ord(symbol)] = vocab[symbol], vocab[symbol + suffix]
        self._inner_and_final[512:] = np.array(list(added_tokens.values())).reshape(
            -1, 1
        )

        self._spelling = self._plain_spellings()
        letters = "".join(filter(str.isalpha, map(chr, self._spelling)))
        self._plain_word = re.compile(f"( ?[{letters}]++)([{_PUNCTUATION}]*+)")

        # Without a decoder, the raw token strings are joined with spaces.
        self._joiner = b"" if spec["decoder"] else b" "
        pieces = {
            token_id: (
                bytes(map(byte_decoder.get, token))
                if spec["decoder"]
                else token.encode()
            )
            for token, token_id in vocab.items()
            if token not in added_tokens
        } | {token_id: content.encode() for content, token_id in added_tokens.items()}
        self._pieces = pa.array(
            [pieces.get(i) for i in range(max(pieces) + 1)], pa.large_binary()
        )

    @staticmethod
    def _refuse_unsupported(spec: dict) -> None:
        model = spec["model"]
        options = ("dropout", "continuing_subword_prefix", "ignore_merges")
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        is_supported = (
            model["type"] == "BPE"
            and not any(model.get(option) for option in options)
            and '"ByteLevel", "add_prefix_space": false'
            in json.dumps(spec["pre_tokenizer"])
            and (spec["decoder"] is None or spec["decoder"]["type"] == "ByteLevel")
            and not any(token[flag] for token in spec["added_tokens"] for flag in flags)
            and not any(
                re.search(f"[{_SPACE}]", t["content"]) for t in spec["added_tokens"]
            )
        )
        if not is_supported:
            raise ValueError("Only byte-level BPE with plain added tokens is supported")

    def _plain_spellings(self) -> dict[int, str]:
        """Build a translation table for a leading space, punctuation and non-splitting letters.

        Most chunks contain only these characters and take a fast path that skips the tokenizer.
        """
        word, punctuation = self._cut(f" a{_PUNCTUATION}")
        translations = {
            " ": word[:-1],
            **dict(zip(_PUNCTUATION, punctuation, strict=True)),
        }
        for letter in filter(str.isalpha, map(chr, range(_END_OF_CYRILLIC))):
            encoded = "".join(self._cut(letter))
            if self._cut(f"a{letter}a") == [f"a{encoded}a"]:
                translations[letter] = encoded
        return str.maketrans(translations)

    def _words(self, chunk: str) -> list[str]:
        if (match := self._plain_word.fullmatch(chunk)) and not self._added.search(
            chunk
        ):
            return [part.translate(self._spelling) for part in match.groups() if part]
        return self._cut(chunk)

    def _cut(self, chunk: str) -> list[str]:
        words = []
        for part in self._added.split(chunk):
            if part in self._letters:
                words.append(self._letters[part])
            else:
                normalized = (
                    self._normalizer.normalize_str(part) if self._normalizer else part
                )
                words += [
                    word for word, _ in self._pre_tokenizer.pre_tokenize_str(normalized)
                ]
        return words

    def _symbols(self, words: pa.Array) -> np.ndarray:
        """Return the words' unmerged symbol ids, with a separator first and after each word."""
        padding = pa.array([""], words.type)
        padded = _build_list_array(
            [len(words) + 2], pa.concat_arrays([padding, words, padding])
        )
        joined = pc.binary_join(padded, pa.scalar("\0", words.type))[0].as_py()
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        is_word_end = np.roll(code_points == 0, -1).view(np.int8)
        return self._inner_and_final[code_points, is_word_end]

    def encode_chunks(self, chunks: Iterable[str]) -> pa.ListArray:
        """Return each chunk's token ids, using a single pair index over all distinct words."""
        chunk_words = map(self._words, chunks)
        word_encoder = _DictionaryEncoder()
        code_batches = []
        while not code_batches or len(code_batches[-1]) == _CUT_AT_ONCE:
            code_batches.append(word_encoder.add(islice(chunk_words, _CUT_AT_ONCE)))
        merged = PairIndex(
            self._symbols(word_encoder.distinct), self._merges
        ).merged_words()
        return _gather_and_concat(merged, pa.concat_arrays(code_batches))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text, skipping nulls and out-of-vocabulary ids."""
        flat_ids = ids.flatten().fill_null(_SENTINEL).to_numpy()
        in_vocab = np.append(np.asarray(self._pieces.is_valid()), False)
        is_valid = in_vocab[np.clip(flat_ids, _SENTINEL, len(self._pieces))]
        ends = np.cumsum(ids.value_lengths().fill_null(0).to_numpy())
        offsets = np.append(
            0, ends - np.flatnonzero(~is_valid).searchsorted(ends)
        ).astype(np.int32)
        pieces = pa.ListArray.from_arrays(
            offsets, self._pieces.take(flat_ids[is_valid])
        )
        joined = pc.binary_join(pieces, pa.scalar(self._joiner, pa.large_binary()))
        return pa.array(iter_strings(joined), pa.string())


def _encode_block(
    batches: Iterator[pa.RecordBatch], tokenizer: BpeTokenizer
) -> Iterator[pa.RecordBatch]:
    """Encode enough batches to fill one block, leaving the rest of the iterator unconsumed."""
    chunk_encoder = _DictionaryEncoder()
    block = []
    n_bytes = 0
    for batch in batches:
        codes = chunk_encoder.add(
            map(_CHUNK_PATTERN.findall, iter_strings(batch.columns[-1]))
        )
        # A batch's columns share one buffer. Copy the passthrough columns so the text can be freed.
        passthrough = batch.remove_column(batch.num_columns - 1).take(
            np.arange(len(batch))
        )
        block.append((passthrough, codes))
        n_bytes += batch.nbytes
        if len(chunk_encoder.distinct) >= _BLOCK_CHUNKS or n_bytes >= _BLOCK_BYTES:
            break
    starts = range(0, len(chunk_encoder.distinct), _CUT_AT_ONCE)
    slices = (
        chunk_encoder.distinct.slice(start, _CUT_AT_ONCE).to_numpy(False)
        for start in starts
    )
    encoded = tokenizer.encode_chunks(chain.from_iterable(slices))
    for passthrough, codes in block:
        columns = [*passthrough.columns, _gather_and_concat(encoded, codes)]
        yield pa.record_batch(columns, [*passthrough.schema.names, "ids"])


def _encode_partition(
    batches: Iterator[pa.RecordBatch], tokenizer: BpeTokenizer
) -> Iterator[pa.RecordBatch]:
    """Replace the text in each batch's last column with its token ids."""
    for first_batch in batches:
        yield from _encode_block(chain([first_batch], batches), tokenizer)
        release_memory()


def encode(docs: DataFrame, tokenizer: BpeTokenizer, output: str = "ids") -> DataFrame:
    """Replace the ``text`` column with its token ids, without truncation or a shuffle.

    No special tokens are added, but any that appear in the text are encoded. Null or empty text
    yields an empty array. All rows are kept, including duplicates. Other columns are passed
    through, except an existing ``output`` column. Identical overlapping pairs merge leftmost first.
    """
    ship_package(docs.sparkSession)
    broadcast = docs.sparkSession.sparkContext.broadcast(tokenizer)
    # mapInArrow does not support dots in column names, so alias passthrough columns by position.
    passthrough_cols = docs.drop("text", output).columns
    quoted_cols = ("`" + name.replace("`", "``") + "`" for name in passthrough_cols)
    aliased = docs.select(*quoted_cols, "text").toDF(
        *map(str, range(len(passthrough_cols))), "text"
    )
    schema = StructType([*aliased.schema[:-1], StructField("ids", _TOKEN_IDS_TYPE)])
    encoded = aliased.mapInArrow(
        lambda batches: _encode_partition(batches, broadcast.value), schema
    )
    return encoded.toDF(*passthrough_cols, output)


def decode(
    df: DataFrame, tokenizer: BpeTokenizer, ids: str = "ids", output: str = "decoded"
) -> DataFrame:
    """Add a column with each row's token ids decoded to text, including special tokens.

    Null and empty arrays decode to an empty string, and unknown ids are skipped. All rows are
    kept, and an existing ``output`` column is overwritten.
    """
    ship_package(df.sparkSession)
    broadcast = df.sparkSession.sparkContext.broadcast(tokenizer)

    @F.arrow_udf("string")
    def decode_ids(token_ids: pa.Array) -> pa.Array:
        texts = broadcast.value.decode(token_ids)
        release_memory()
        return texts

    return df.withColumn(output, decode_ids(ids))
