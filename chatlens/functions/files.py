"""Column expressions for file names, object keys and links."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SEGMENT_BYTES = 255


def file_extension(path: Column | str) -> Column:
    """Return the extension with its dot, ignoring leading dots. Empty if the path is null or has no extension."""
    base_name = F.ltrim(F.substring_index(path, "/", -1), F.lit("."))
    return F.coalesce(F.regexp_extract(base_name, r"\.[^.]*+\z", 0), F.lit(""))


def object_name(message_id: Column | str, file_name: Column | str) -> Column:
    """Build the object store name for a message's media from the message ID and file extension."""
    return F.concat_ws("", message_id, file_extension(file_name))


def extract_file_id(link: Column | str) -> Column:
    """Extract the file ID from a legacy store link: the second-to-last segment, or the whole link if it has no slash."""
    return F.substring_index(F.substring_index(link, "/", -2), "/", 1)


def is_valid_path_segment(col_name: str) -> Column:
    """Check whether the column holds a valid file or directory name that cannot cause path traversal."""
    return F.expr(_valid_path_segment_sql(col_name))


def store_path(folder_col: str, name_col: str) -> Column:
    """Build a file's path relative to the store root from its folder and name columns.

    Names come from messages and are untrusted. Invalid path segments are replaced with their SHA-256
    digest, so the file can still be stored and retrieved, and is never written outside the store.
    """
    segments = [
        f"IF({_valid_path_segment_sql(col)}, {col}, 'escaped-' || sha2({col}, 256))"
        for col in (folder_col, name_col)
    ]
    return F.expr(" || '/' || ".join(segments))


def _valid_path_segment_sql(col_name: str) -> str:
    return f"""octet_length({col_name}) <= {MAX_SEGMENT_BYTES} AND {col_name} NOT IN ('', '.', '..')
               AND NOT contains({col_name}, '/') AND NOT contains({col_name}, char(0))"""
