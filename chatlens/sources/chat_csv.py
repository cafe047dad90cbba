"""Write and read one time-ordered CSV file per chat, without loading a whole chat into a single task.

Messages are sorted across the cluster and written as part files. An index of *pieces*, each a bounded chunk
of one chat's lines, records every piece's offset in its chat's file. Tasks copy the pieces to those offsets in
parallel, and the same index lets a reader split files that quoted line breaks would otherwise make unsplittable.

Strings are always quoted and nulls never are, which distinguishes null, empty strings and literals like ``NULL``.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from chatlens.functions.calendar import format_utc_timestamp
from chatlens.functions.files import MAX_SEGMENT_BYTES
from chatlens.schemas import MESSAGES
from chatlens.sources import file_tasks
from chatlens.sources.editions import (
    EXPORT_FOLDER,
    set_current_version,
    new_export_version,
)
from chatlens.sources.file_store import FileStore, run_tasks, repartition_files
from chatlens.sources.folders import HadoopFolder
from chatlens.sources.scratch import ScratchFolder

FILE_ORDER = ("chat_id", "send_date", "id")
HEADER = (",".join(MESSAGES.columns) + "\n").encode()

# Target size of the portion of a file that one task assembles.
STRIPE_BYTES = 128 << 20

# Maximum username code points that fit in a path segment along with any chat id, at four bytes each.
_SEGMENT_CODE_POINTS = 56

_PIECE_SCHEMA = "chat_id bigint, send_date timestamp, id bigint, part string, part_offset bigint, length bigint, records bigint"


def export_name(chat_id: Column | str, username: Column | str) -> Column:
    """Build the file name ``<username>.<chat id>.csv``. The id prevents collisions on null or duplicate usernames.

    A username too long for one path segment is split across subfolders.
    """
    safe_name = F.coalesce(
        F.nullif(F.regexp_replace(username, r"[^\p{L}\p{N}_-]", "_"), F.lit("")),
        F.lit("chat"),
    )
    segmented_name = F.regexp_replace(
        safe_name, f"(.{{{_SEGMENT_CODE_POINTS}}})(?=.)", "$1/"
    )
    flat_path, nested_path = (
        F.format_string("%s.%d.csv", name, chat_id)
        for name in (safe_name, segmented_name)
    )
    return F.when(F.octet_length(flat_path) <= MAX_SEGMENT_BYTES, flat_path).otherwise(
        nested_path
    )


def csv_line() -> Column:
    """Serialize a message as one CSV record, including the trailing newline."""

    def format_field(column: str, sql_type: str) -> Column:
        if sql_type == "string":
            return F.expr(
                f"""coalesce('"' || replace({column}, '"', '""') || '"', '')"""
            )
        return (
            format_utc_timestamp(column)
            if sql_type == "timestamp"
            else F.expr(f"string({column})")
        )

    return F.concat(
        F.concat_ws(
            ",", *(format_field(*column) for column in MESSAGES.columns.items())
        ),
        F.lit("\n"),
    )


def publish_chat_files(
    messages: DataFrame,
    chats: DataFrame,
    export_dir: str,
    store: FileStore,
    stripe_bytes: int = STRIPE_BYTES,
) -> DataFrame:
    """Publish a new export version with one file per chat that has messages, then set it as the current version.

    ``messages`` must be range-partitioned and sorted by ``FILE_ORDER``, which spreads a large chat across tasks.
    Chats are joined to the pieces rather than the messages to avoid shuffling message text. Part files are staged in
    a dedicated folder under ``export_dir`` until the version is published. Returns the piece index.
    """
    staging = ScratchFolder(messages.sparkSession, export_dir)
    version = new_export_version()
    pieces_df = _assign_piece_offsets(_write_pieces(messages, staging)).join(
        chats.selectExpr("id AS chat_id", "username"), "chat_id"
    )
    path = F.concat(
        F.lit(f"{EXPORT_FOLDER}/{version}/"), export_name("chat_id", "username")
    )
    index_df = ScratchFolder(messages.sparkSession).materialize(
        pieces_df.withColumn("path", path)
    )
    with store.drafts() as drafts_dir:
        bytes_written_df = _assemble_draft_files(
            index_df, staging, drafts_dir, stripe_bytes
        )
        files_df = index_df.where("first_position = 1").selectExpr(
            "path", "size", "chat_id || '.0' AS draft"
        )
        files_df = repartition_files(files_df, "path").join(
            bytes_written_df, "path", "left"
        )
        run_tasks(files_df, partial(file_tasks.publish_drafts, store.uri, drafts_dir))
    set_current_version(store, version)
    staging.discard()
    return index_df


def read_chat_files(index_df: DataFrame, store: FileStore) -> DataFrame:
    """Parse published files into the message columns, ``username`` and each record's ``position`` in its file."""
    pieces_df = index_df.select(
        "path", "size", "username", "offset", "length", "records", "first_position"
    )
    read_pieces = partial(
        file_tasks.read_csv_pieces,
        store.uri,
        HEADER,
        to_arrow_schema(StructType.fromDDL(MESSAGES.ddl)),
    )
    output_schema = f"{MESSAGES.ddl}, username string, position bigint"
    return repartition_files(pieces_df, "path", "offset").mapInArrow(
        read_pieces, output_schema
    )


def _write_pieces(messages: DataFrame, staging: ScratchFolder) -> DataFrame:
    """Write one part file per task."""
    lines_df = messages.select(*FILE_ORDER, csv_line().alias("line"))
    return lines_df.mapInArrow(
        partial(file_tasks.write_csv_pieces, staging.path("parts")), _PIECE_SCHEMA
    )


def _assign_piece_offsets(pieces_df: DataFrame) -> DataFrame:
    """Add each piece's total file ``size``, its byte ``offset`` in that file and the position of its first record."""
    preceding_window = (
        Window.partitionBy("chat_id")
        .orderBy("send_date", "id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return pieces_df.withColumns(
        {
            "size": F.sum("length").over(Window.partitionBy("chat_id")) + len(HEADER),
            "offset": F.zeroifnull(F.sum("length").over(preceding_window))
            + len(HEADER),
            "first_position": F.zeroifnull(F.sum("records").over(preceding_window)) + 1,
        }
    )


def _assemble_draft_files(
    index_df: DataFrame, staging: ScratchFolder, drafts_dir: str, stripe_bytes: int
) -> DataFrame:
    """Assemble each file's draft, ``<chat id>.0``, and return the bytes ``written`` per ``path``.

    On a mounted file system, tasks write to the same file in parallel. Otherwise they write one file per stripe
    for the file system to concatenate. A store that supports neither requires each object to be written as one
    stream, so each file is a single stripe.
    """
    folder = HadoopFolder(index_df.sparkSession, drafts_dir)
    is_mounted = file_tasks.is_mounted(drafts_dir)
    use_concat = not is_mounted and folder.can_concatenate()
    stripe_expr = (
        f"(offset - {len(HEADER)}) DIV {stripe_bytes}"
        if is_mounted or use_concat
        else "0"
    )
    stripes_df = index_df.selectExpr(
        "*",
        f"{stripe_expr} AS stripe",
        f"chat_id || '.' || ({stripe_expr if use_concat else 0}) AS draft",
    )
    sorted_df = repartition_files(stripes_df, "chat_id", "stripe").sortWithinPartitions(
        "draft", "offset"
    )
    copy_pieces = partial(
        file_tasks.assemble_csv_drafts, drafts_dir, staging.path("parts"), HEADER
    )
    pieces_df = sorted_df.select(
        "path", "draft", "offset", "part", "part_offset", "length"
    )
    write_results_df = staging.materialize(
        pieces_df.mapInArrow(copy_pieces, "path string, written bigint")
    )
    if use_concat:
        multi_stripe_df = (
            stripes_df.where("stripe > 0")
            .groupBy("chat_id")
            .agg(F.sort_array(F.collect_set("stripe")))
        )
        for chat_id, remaining_stripes in multi_stripe_df.toLocalIterator():
            folder.concatenate(
                *(f"{chat_id}.{stripe}" for stripe in [0, *remaining_stripes])
            )
    return write_results_df.groupBy("path").agg(F.expr("sum(written) AS written"))
