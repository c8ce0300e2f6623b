"""Near-duplicate detection with SimHash and an anchor-point join over a covering code.

In an anchor-point join (Afrati et al., 2012), each bit string is indexed under its *home anchor*,
the codeword within the covering radius, and *probes* all codewords within that radius plus the
distance threshold. Two strings within the threshold therefore match on the home anchor of either.

A code over all 64 bits would need tens of thousands of probes or produce a few huge groups. The
join therefore runs on each half of the fingerprint, using the perfect Hamming code of length 31
(2**26 anchors, radius 1). Fingerprints within Hamming distance 4 differ by at most 2 bits in the
first half or at most 1 in the second, so about 170 probes find every pair.
"""

from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewood.functions.values import literal_array
from ratewood.llm.components import connected_components
from ratewood.llm.documents import (
    get_column_ddl,
    document_key,
    select_distinct_documents,
    repartition_if_few_row_groups,
    text_or_empty,
)
from ratewood.models.batches import rechunk_batches
from ratewood.operators.joins import salted_join
from ratewood.workspace import stage, staging

CODE_LENGTH = 31
COVERING_RADIUS = 1
MAX_DISTANCE = 7

_CHECK_BITS = CODE_LENGTH.bit_length()
_HOMES_PER_SLICE = 1000
_HASHES_PER_CHUNK = 1 << 15
_EDGES_PER_CHUNK = 1 << 20


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Cluster documents into connected components of similar fingerprints.

    Null texts and texts with no words have fingerprint zero and are matched like any other.
    Repeated rows count as duplicates. A null id is used as the component id only if the cluster
    has no other id. Other columns are ignored.

    Args:
        shingle_words: See `fingerprint`.
        max_distance: Maximum Hamming distance at which two fingerprints are connected.

    Returns:
        One row per input row, with ``doc_id``, ``fingerprint`` as a signed long, and
        ``component_id``, the smallest id in its cluster.
    """
    clusters_df = _groups(docs, shingle_words, max_distance)
    return clusters_df.selectExpr(
        "doc.doc_id", "fingerprint", "first.doc_id AS component_id"
    )


def drop_near_copies(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each `find_near_duplicates` cluster, unchanged."""
    clusters_df = _groups(docs, shingle_words, max_distance)
    return select_distinct_documents(
        docs, clusters_df.filter("doc = first").select("doc").distinct()
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of a text from the XXH64 hashes (seed 42) of its word shingles.

    A bit is set if it is set in more than half of the hashes. ASCII letters are lowercased, and
    repeated shingles count each time. A text shorter than ``shingle_words`` is a single shingle.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(42)), ">u8")
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_CHUNK):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_CHUNK].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), "big", signed=True
    )


def moves_to_anchors(radius: int) -> list[list[int]]:
    """Return, for each syndrome, all XOR masks of at most ``radius`` bits that yield a codeword.

    The syndrome of a bit string is the XOR of the 1-based positions of its set bits.
    """
    flip_masks = [[] for _ in range(CODE_LENGTH + 1)]
    for weight in range(radius + 1):
        for positions in combinations(range(1, CODE_LENGTH + 1), weight):
            flip_masks[reduce(xor, positions, 0)].append(
                sum(1 << pos - 1 for pos in positions)
            )
    return flip_masks


def near_fingerprints(distinct_df: DataFrame, max_distance: int) -> DataFrame:
    """Return ``fingerprint`` pairs ``a < b`` within ``max_distance``; a pair may appear twice."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    thresholds = max_distance // 2, max((max_distance - 1) // 2, 0)
    index_df = _explode_by_anchor(distinct_df, [COVERING_RADIUS] * 2)
    probe_df = _explode_by_anchor(
        distinct_df, [COVERING_RADIUS + threshold for threshold in thresholds]
    )
    candidates_df = salted_join(
        index_df.toDF("anchor", "a").hint("shuffle_hash"),
        probe_df.toDF("anchor", "b"),
        "anchor",
        ["a"],
        rows_per_slice=_HOMES_PER_SLICE,
    )
    return candidates_df.filter(f"a < b AND bit_count(a ^ b) <= {max_distance}").select(
        "a", "b"
    )


def spanning_links(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Reduce a task's edges (``a``, ``b``) to star graphs with the same connected components.

    This avoids shuffling or materializing all pairs within a large near-duplicate cluster.
    """
    for batch in rechunk_batches(batches, _EDGES_PER_CHUNK):
        nodes, edges = np.unique([batch["a"], batch["b"]], return_inverse=True)
        roots = np.arange(len(nodes))
        edges = edges.reshape(2, -1)
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while not np.array_equal(grandparents := roots[roots], roots):
                roots = grandparents
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        is_child = nodes[roots] != nodes
        yield pa.record_batch({"a": nodes[roots[is_child]], "b": nodes[is_child]})


def _explode_by_anchor(distinct_df: DataFrame, radii: list[int]) -> DataFrame:
    """Explode each fingerprint to one row per ``anchor`` within the radius of each half."""
    parity_masks = [
        sum(1 << pos - 1 for pos in range(1, CODE_LENGTH + 1) if pos >> bit & 1)
        for bit in range(_CHECK_BITS)
    ]
    syndrome_expr = " + ".join(
        f"shiftleft(bit_count(word & {parity_mask}L) & 1, {bit})"
        for bit, parity_mask in enumerate(parity_masks)
    )
    flip_masks = literal_array(map(moves_to_anchors, radii), "array<array<bigint>>")
    mask = (1 << CODE_LENGTH) - 1
    halves_expr = f"array(fingerprint & {mask}, shiftright(fingerprint, 32) & {mask})"
    return (
        distinct_df.selectExpr(
            "fingerprint", f"posexplode({halves_expr}) AS (half, word)"
        )
        .withColumn("move", F.explode(flip_masks[F.col("half")][F.expr(syndrome_expr)]))
        .selectExpr("(word ^ move) * 2 + half AS anchor", "fingerprint")
    )


def _fingerprint_batches(
    batches: Iterable[pa.RecordBatch], shingle_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = [
            fingerprint(text.as_py(), shingle_words) for text in batch["data"]
        ]
        yield pa.record_batch(
            {"doc": batch["doc"], "fingerprint": pa.array(fingerprints, pa.int64())}
        )


def _groups(docs: DataFrame, shingle_words: int, max_distance: int) -> DataFrame:
    """Return each row's ``doc``, ``fingerprint`` and cluster representative (``first``).

    Fingerprints are deduplicated before the join, so exact duplicates never generate pairs.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts_df = repartition_if_few_row_groups(
        docs.select(document_key(), text_or_empty().cast("binary").alias("data"))
    )
    fingerprint_fn = partial(_fingerprint_batches, shingle_words=shingle_words)
    min_doc = F.expr("min_by(doc, struct(doc.doc_id IS NULL, doc))")
    with staging(docs.sparkSession) as keep:
        fingerprints_df = keep(
            texts_df.mapInArrow(
                fingerprint_fn, f"{get_column_ddl(texts_df, 'doc')}, fingerprint long"
            )
        )
        distinct_df = keep(
            fingerprints_df.groupBy("fingerprint").agg(min_doc.alias("doc"))
        )
        edges_df = near_fingerprints(distinct_df, max_distance)
        roots_df = connected_components(
            edges_df.mapInArrow(spanning_links, edges_df.schema), keep
        )
        components_df = distinct_df.join(
            roots_df.toDF("fingerprint", "root"), "fingerprint", "left"
        )
        components_df = keep(
            components_df.withColumn("root", F.coalesce("root", "fingerprint"))
        )
        representatives_df = components_df.groupBy("root").agg(min_doc.alias("first"))
        labeled_df = salted_join(
            components_df.drop("doc"), representatives_df, "root", ["fingerprint"]
        ).drop("root")
        return stage(salted_join(fingerprints_df, labeled_df, "fingerprint", ["doc"]))
