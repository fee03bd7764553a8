"""Near-duplicate detection with SimHash. The search shuffles only 64-bit fingerprints."""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendtrail.llm.hamming import find_hamming_edges
from spendtrail.llm.runtime import iter_utf8_bytes, lookup_table, ship_package
from spendtrail.primitives.graphs import connected_components
from spendtrail.primitives.keyed import get_first_per_key, null_safe_join, skew_join
from spendtrail.storage import materialize

_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 16


def simhash(text: bytes, shingle_words: int) -> int:
    """Compute the signed SimHash of UTF-8 text by bitwise majority of its XXH64 shingle hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words forms a single shingle. A text with no words has fingerprint 0.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
        batch = hashes[start : start + _SHINGLE_BATCH_SIZE]
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "little", signed=True
    )


def _fingerprint(docs: DataFrame, shingle_words: int) -> Column:
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word")
    ship_package(docs.sparkSession)

    @F.arrow_udf("long")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [simhash(text, shingle_words) for text in iter_utf8_bytes(texts)],
            pa.int64(),
        )

    return compute_fingerprints("text").alias("fingerprint")


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Assign each document to a connected component of near duplicates.

    ``component`` is the group's minimum fingerprint, so it is unique even with duplicate ids.
    """
    fingerprints = materialize(docs.select("doc_id", _fingerprint(docs, shingle_words)))
    vertices = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id"))
    )
    components = connected_components(find_hamming_edges(vertices, max_distance))
    labelled = materialize(
        skew_join(
            vertices,
            components.toDF("fingerprint", "component"),
            ["fingerprint"],
            "left",
        )
    ).withColumn("component", F.coalesce("component", "fingerprint"))
    component_ids = labelled.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    assignments = skew_join(
        fingerprints, skew_join(labelled, component_ids, ["component"]), ["fingerprint"]
    )
    return assignments.select("doc_id", "fingerprint", "component_id", "component")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` for each ``(doc_id, text)`` row.

    Fingerprints within Hamming distance ``max_distance`` are connected, and each connected
    component is identified by its minimum id. Fingerprints are deduplicated before the search, so
    a group's cost depends only on its number of distinct fingerprints.

    Returns one row per input row, including duplicates, and drops other columns. Null, empty and
    blank texts have fingerprint 0, which is matched normally. Tied bits resolve to 0. Rows with a
    null id are also matched normally, but ``component_id`` is null only if all ids in the group
    are null. Long texts are not truncated. Empty input returns an empty DataFrame.
    """
    return _assign_components(docs, shingle_words, max_distance).drop("component")


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep only the row with the minimum id in each near-duplicate group, preserving its columns.

    Rows are identified by id. Only rows with duplicate ids are fingerprinted a second time, and
    ties between them are broken by the smallest fingerprint, then the smallest text.
    """
    groups = materialize(_assign_components(docs, shingle_words, max_distance))
    order_by = [F.asc_nulls_last("doc_id"), "fingerprint"]
    canonical_keys = get_first_per_key(groups, ["component"], order_by).select(
        "doc_id", "fingerprint"
    )
    is_canonical = F.col("doc_id").eqNullSafe(F.col("component_id"))
    flagged_ids = lookup_table(
        groups.groupBy("doc_id")
        .agg(
            (F.count("*") > 1).alias("is_repeated"),
            F.every(is_canonical).alias("is_kept"),
        )
        .filter("is_repeated OR NOT is_kept")
    )
    unique_docs = docs.join(
        flagged_ids, docs["doc_id"].eqNullSafe(flagged_ids["doc_id"]), "left_anti"
    )
    duplicate_ids = flagged_ids.filter("is_repeated")
    if duplicate_ids.isEmpty():
        return unique_docs
    candidates = docs.join(
        duplicate_ids, docs["doc_id"].eqNullSafe(duplicate_ids["doc_id"]), "left_semi"
    )
    fingerprinted = candidates.select(
        "doc_id", _fingerprint(docs, shingle_words), F.struct("*").alias("row")
    )
    matched = null_safe_join(
        fingerprinted, canonical_keys, ["doc_id", "fingerprint"], "left_semi"
    )
    return unique_docs.union(
        get_first_per_key(matched, ["fingerprint"], ["row.text"]).select("row.*")
    )
