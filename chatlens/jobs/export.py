"""Export each chat in the archive as a CSV file."""

from pyspark.sql import DataFrame

from chatlens.schemas import CHATS, MESSAGES
from chatlens.sources.archive import Archive
from chatlens.sources.chat_csv import FILE_ORDER, publish_chat_files, read_chat_files
from chatlens.sources.file_store import FileStore


def export_chats(archive: Archive, export_dir: str, store: FileStore) -> DataFrame:
    """Write one time-ordered CSV file per known chat that has messages, superseding all previous exports.

    ``export_dir`` holds intermediate files. Returns a DataFrame that lazily reads the published files.
    """
    index = publish_chat_files(
        archive.read_sorted(MESSAGES, FILE_ORDER),
        archive.read(CHATS),
        export_dir,
        store,
    )
    return read_chat_files(index, store)
