"""Pack tokenised documents into training sequences with little padding and as few splits as possible."""

from collections import Counter
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.llm.frames import Workspace, document_texts, temp_column_name
from chatlens.llm.packing_plan import PackingPattern, plan_packing_patterns
from chatlens.llm.tokenization import ID_TYPE, TextEncoder
from chatlens.llm.words import to_record_batch, bounded_batches

WINDOW_TOKENS = 1024

# Larger batches tokenise faster because more words repeat, but use about fifteen times their size in memory.
_BATCH_BYTES = 3 * 2**19

# The n pieces of each length are ranked in slices of about this many rows, or sqrt(n) rows if that is larger.
_SLICE_ROWS = 256


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_file: str | Path,
    window: int = WINDOW_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each document, append ``end_id`` and split it into full windows plus a remainder.

    Returns one row per piece with ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian
    unsigned 32-bit integers). Empty or null text produces a single piece containing only ``end_id``.
    """
    encoder = TextEncoder(tokenizer_file)
    end_bytes = np.array(end_id, ID_TYPE).tobytes()
    id_size = ID_TYPE.itemsize

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        pieces = []
        for doc_id, encoded in zip(
            batch["doc_id"].to_pylist(), encoder.encode(batch["text"])
        ):
            ids = encoded.as_py() + end_bytes
            doc_tokens = len(ids) // id_size
            for start in range(0, doc_tokens, window):
                piece = ids[start * id_size : (start + window) * id_size]
                pieces.append((doc_id, start, len(piece) // id_size, doc_tokens, piece))
        return to_record_batch(
            pieces, ["doc_id", "start", "length", "doc_tokens", "ids"]
        )

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with encoder:
            yield from map(split_batch, bounded_batches(batches, _BATCH_BYTES))

    texts = document_texts(docs).withColumn("text", F.make_valid_utf8("text"))
    return texts.mapInArrow(
        split_partition,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def assign_sequences(pieces: DataFrame, window: int = WINDOW_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, both contiguous from 0, replacing columns of those names.

    Pieces are keyed by ``doc_id`` and ``start`` and must have a ``length`` from 1 to ``window``. Only the length
    histogram is collected to the driver to plan slots. The n-th piece of each length fills that length's n-th slot.
    """
    spark = pieces.sparkSession
    pieces = Workspace(spark).store(pieces.drop("sequence_id", "offset")).rows
    histogram = np.zeros(window + 1, np.int64)
    for length, count in (
        pieces.groupBy(F.when(F.col("length").between(1, window), F.col("length")))
        .count()
        .collect()
    ):
        if length is None:
            raise ValueError(f"{count} pieces do not have a length from 1 to {window}")
        histogram[length] = count

    # The plan has only a few packing patterns per length, so its size is bounded by the window.
    slot_col = temp_column_name("slot")
    rank_col = temp_column_name("rank")
    slots = spark.createDataFrame(
        _build_slots(plan_packing_patterns(histogram))
    ).select("length", F.struct("*").alias(slot_col))
    rank_in_slot = F.col(rank_col) - F.col(slot_col)["first_rank"]
    candidates = _rank_within_length(pieces, histogram, rank_col).join(
        F.broadcast(slots), "length"
    )
    assigned = candidates.where(
        (rank_in_slot >= 0) & (rank_in_slot < F.col(slot_col)["count"])
    )
    sequence_id = F.col(slot_col)["first_sequence"] + rank_in_slot
    return assigned.select(
        *pieces.columns,
        sequence_id.alias("sequence_id"),
        F.col(slot_col)["offset"].alias("offset"),
    )


def assemble_sequences(
    assigned_pieces: DataFrame, window: int = WINDOW_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Return each sequence's ``n_tokens``, ordered ``pieces`` and concatenated ``ids``, in the pieces' binary format.

    The ids are padded to the window unless the token count is a power of two, which is already a valid batch shape.
    """
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = assigned_pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), parts.alias("parts")
    )
    ids = F.aggregate(
        F.col("parts.ids"), F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    padded_length = (
        F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens"))
        .otherwise(window)
        .cast("int")
    )
    padded_ids = F.rpad(
        ids,
        padded_length * ID_TYPE.itemsize,
        F.lit(np.array(pad_id, ID_TYPE).tobytes()),
    )
    piece_metadata = F.transform("parts", lambda part: part.dropFields("ids"))
    return sequences.select(
        "sequence_id",
        "n_tokens",
        piece_metadata.alias("pieces"),
        padded_ids.alias("ids"),
    )


def _build_slots(patterns: Counter[PackingPattern]) -> pa.Table:
    """Return one row per slot in each packing pattern, with its length, rank range, first sequence id and offset."""
    rows, next_rank, first_sequence = [], Counter(), 0
    for pattern, count in sorted(patterns.items(), reverse=True):
        offset = 0
        for length in pattern:
            rows.append((length, next_rank[length], count, first_sequence, offset))
            next_rank[length] += count
            offset += length
        first_sequence += count
    columns = np.array(rows, np.int64).reshape(-1, 5).T
    return pa.table(
        list(columns), ["length", "first_rank", "count", "first_sequence", "offset"]
    )


def _rank_within_length(
    pieces: DataFrame, histogram: np.ndarray, rank_col: str
) -> DataFrame:
    """Rank the pieces of each length from 0, salting to avoid skew since half of all pieces may be full windows."""
    slice_col = temp_column_name("slice")
    offset_col = temp_column_name("before")
    n_slices = (
        np.minimum(histogram // _SLICE_ROWS, np.sqrt(histogram)).astype(np.int64) + 1
    )
    slice_counts = pieces.sparkSession.createDataFrame(
        pa.table({"length": np.arange(len(histogram)), slice_col: n_slices})
    )
    salted = pieces.join(F.broadcast(slice_counts), "length").withColumn(
        slice_col, F.pmod(F.xxhash64("doc_id", "start"), slice_col)
    )
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy(slice_col))
    offsets = (
        salted.groupBy("length", slice_col)
        .count()
        .select("length", slice_col, (running_total - F.col("count")).alias(offset_col))
    )
    rank_in_slice = F.row_number().over(
        Window.partitionBy("length", slice_col).orderBy("doc_id", "start")
    )
    return salted.join(offsets, ["length", slice_col]).withColumn(
        rank_col, F.col(offset_col) + rank_in_slice - 1
    )
