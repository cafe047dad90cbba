"""DataFrame-to-DataFrame transformations. None of them modifies an archive or a file store."""
