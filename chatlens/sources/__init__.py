"""Readers and writers for table folders, feed dumps, the archive, databases and file stores."""
