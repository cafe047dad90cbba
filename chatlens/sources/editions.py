"""Editions of the export: each run publishes a whole new set of files, and ``exports/CURRENT`` names the valid one.

A reader who follows that pointer sees every chat exactly once, even after a chat was renamed or while the next
export is running.
"""

import uuid
from datetime import UTC, datetime

from chatlens.sources.file_store import FileStore
from chatlens.sources.folders import HadoopFolder

EXPORT_FOLDER = "exports"
CURRENT_POINTER_PATH = f"{EXPORT_FOLDER}/CURRENT"


def new_export_version() -> str:
    """Return a unique version directory name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%fZ}-{uuid.uuid4().hex[:6]}"


def set_current_version(store: FileStore, version: str) -> None:
    store.put_text(CURRENT_POINTER_PATH, version)


def get_current_version(store: FileStore) -> str | None:
    """Return the current version's directory name under ``exports``, or None if no export has completed."""
    folder = HadoopFolder(store.spark, store.uri)
    return (
        folder.read_text(CURRENT_POINTER_PATH)
        if folder.contains(CURRENT_POINTER_PATH)
        else None
    )


def list_superseded_versions(store: FileStore) -> list[str]:
    """Return the URIs of older exports, including incomplete ones. Deletion is left to the store's owner."""
    current = get_current_version(store) or ""
    names = HadoopFolder(store.spark, store.uri).names_in(EXPORT_FOLDER)
    return [
        f"{store.uri}/{EXPORT_FOLDER}/{name}"
        for name in names
        if name[:8].isdigit() and name < current
    ]
