"""PySpark analytics and maintenance jobs for large chat history archives."""

from chatlens.operators.history import History
from chatlens.session import build_session
from chatlens.sources.archive import Archive
from chatlens.sources.file_store import FileStore

__all__ = ["Archive", "FileStore", "History", "build_session"]
