"""Find the token k-mers that occur more than once, the repeated edges of a corpus's De Bruijn graph.

There is an edge for nearly every word, so edges are shuffled in packed blocks at about ten bytes per edge. Each
batch deduplicates its edges before the shuffle, which prevents very common passages from causing task skew.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.words import (
    NOT_WHITESPACE,
    WordBatch,
    to_record_batch,
    bounded_batches,
    concat_ranges,
    run_starts,
)
from chatlens.session import parallelism

# Link types (``tie`` column): first occurrence in the corpus, first in the batch, or previous in the same document.
CORPUS, BATCH, CYCLE = range(3)

_COLUMNS = "tie", "doc_id", "start", "end", "source_id", "shift"
_BATCH_BYTES = 6 * 2**20
_BUCKET_BYTES = 4 * 2**20


def find_repeated_edges(texts: DataFrame, k: int, hash_bits: int) -> DataFrame:
    """Link the edges [``start``, ``end``) of ``doc_id`` to their occurrence in ``source_id``, offset by ``shift`` words.

    Every occurrence of an edge after the first is in exactly one row. The source of a ``BATCH`` link has its own
    ``CORPUS`` link, a self-link if it is the first occurrence. Edges are compared by hashes of at most 63 bits.
    """
    text_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(parallelism(texts.sparkSession), text_bytes // _BUCKET_BYTES)

    def bucket_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded_batches(batches, _BATCH_BYTES):
            yield _build_edge_blocks(batch, k, hash_bits, n_buckets)

    # A retried task must produce the same batches, since some buckets may have consumed its first attempt's output.
    sorted_texts = texts.sortWithinPartitions("doc_id")
    blocks = sorted_texts.mapInArrow(
        bucket_edges, "bucket long, edges binary, places binary, ties binary"
    )
    return blocks.groupBy("bucket").applyInArrow(
        _link_to_first_occurrence, ", ".join(f"{name} long" for name in _COLUMNS)
    )


def _build_edge_blocks(
    batch: pa.RecordBatch, k: int, hash_bits: int, n_buckets: int
) -> pa.RecordBatch:
    """Build one block of distinct edges per bucket, plus one block of the links resolved within the batch."""
    edges, counts = WordBatch(batch["text"], NOT_WHITESPACE).grams(k)
    edges &= (2**hash_bits - 1) << 1
    doc_ids = np.repeat(batch["doc_id"].to_numpy(), counts)
    positions = concat_ranges(0, counts)
    indices, first_indices = _occurrences(
        edges, _duplicate_candidate_mask(edges), doc_ids, positions
    )
    repeat_offsets = np.flatnonzero(indices != first_indices)
    repeat_offsets = repeat_offsets[np.argsort(indices[repeat_offsets])]
    repeats = indices[repeat_offsets]
    previous = indices[repeat_offsets - 1]
    is_cycle = doc_ids[repeats] == doc_ids[previous]
    sources = np.where(is_cycle, previous, first_indices[repeat_offsets])
    # Set the unused low bit to force a link for this edge, even if it is the first occurrence in the corpus.
    edges[sources[~is_cycle]] |= 1

    shifts = positions[sources] - positions[repeats]
    run_keys = (
        doc_ids[repeats],
        doc_ids[sources],
        shifts,
        repeats - np.arange(len(repeats)),
    )
    heads = np.flatnonzero(
        np.logical_or.reduce([run_starts(values) for values in run_keys])
    )
    starts = positions[repeats[heads]]
    ends = starts + np.diff(heads, append=len(repeats))
    link_types = np.where(is_cycle[heads], CYCLE, BATCH)
    links = np.column_stack(
        [
            link_types,
            doc_ids[repeats[heads]],
            starts,
            ends,
            doc_ids[sources[heads]],
            shifts[heads],
        ]
    )
    rows = [(int(edges.sum()) % n_buckets, b"", b"", links.tobytes())]

    buckets = ((edges >> 1) % n_buckets).astype(np.min_scalar_type(n_buckets))
    buckets[repeats] = n_buckets
    order = np.argsort(buckets, kind="stable")[: len(edges) - len(repeats)]
    bounds = [*np.flatnonzero(run_starts(buckets[order])), len(order)]
    for start, end in zip(bounds, bounds[1:]):
        block = order[start:end]
        rows.append(
            (
                int(buckets[block[0]]),
                edges[block].tobytes(),
                _pack(doc_ids[block], positions[block]),
                b"",
            )
        )
    return to_record_batch(rows, ["bucket", "edges", "places", "ties"])


def _link_to_first_occurrence(blocks: pa.Table) -> pa.Table:
    """Link one bucket's edges to their first occurrence, and pass through the links already resolved per batch."""
    packed = list(zip(blocks["edges"].to_pylist(), blocks["places"].to_pylist()))
    edges = np.frombuffer(b"".join(block for block, _ in packed), np.uint64)
    doc_ids, positions = np.hstack(
        [_unpack(locations, len(block) // 8) for block, locations in packed]
    )
    needs_link = edges & 1 == 1
    indices, sources = _occurrences(
        edges >> 1, _duplicate_candidate_mask(edges) | needs_link, doc_ids, positions
    )
    keep_mask = (indices != sources) | needs_link[indices]
    indices = indices[keep_mask]
    sources = sources[keep_mask]
    starts = positions[indices]
    corpus_links = [
        np.full(len(indices), CORPUS),
        doc_ids[indices],
        starts,
        starts + 1,
        doc_ids[sources],
        positions[sources] - starts,
    ]
    local_links = np.frombuffer(b"".join(blocks["ties"].to_pylist()), np.int64).reshape(
        -1, len(_COLUMNS)
    )
    return pa.table(
        {
            name: np.concatenate(parts)
            for name, *parts in zip(_COLUMNS, corpus_links, local_links.T)
        }
    )


def _duplicate_candidate_mask(edges: np.ndarray) -> np.ndarray:
    """Flag possible duplicates by sorting on the leading hash bits, which rules out most edges far faster than argsort."""
    index_bits = len(edges).bit_length()
    sorted_keys = np.sort(
        edges >> index_bits << index_bits | np.arange(len(edges), dtype=np.uint64)
    )
    starts = run_starts(sorted_keys >> index_bits)
    mask = np.zeros(len(edges), bool)
    mask[sorted_keys[~(starts & np.roll(starts, -1))] & (2**index_bits - 1)] = True
    return mask


def _occurrences(
    edges: np.ndarray, mask: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the selected indices sorted by edge then corpus order, and the index of each one's first occurrence."""
    indices = np.flatnonzero(mask)
    indices = indices[
        np.lexsort((positions[indices], doc_ids[indices], edges[indices]))
    ]
    starts = run_starts(edges[indices])
    return indices, indices[starts][np.cumsum(starts) - 1]


def _pack(doc_ids: np.ndarray, positions: np.ndarray) -> bytes:
    """Compress delta-encoded ids and word positions, byte-shuffling them first so small integers compress better."""
    values = np.concatenate([np.diff(doc_ids, prepend=0), positions])
    return pa.compress(
        values.view(np.uint8).reshape(-1, 8).T.copy(), "zstd", asbytes=True
    )


def _unpack(packed: bytes, count: int) -> np.ndarray:
    byte_planes = np.frombuffer(
        pa.decompress(packed, 16 * count, "zstd") if count else b"", np.uint8
    )
    doc_id_deltas, positions = (
        byte_planes.reshape(8, 2 * count).T.copy().view(np.int64).reshape(2, count)
    )
    return np.stack([np.cumsum(doc_id_deltas), positions])
