"""Resolve full paths for a file listing stored as a parent-child hierarchy."""

from pyspark.sql import DataFrame

from chatlens.sources.scratch import checkpoint

ROOT_ID = "root"


def resolve_paths(entries: DataFrame) -> DataFrame:
    """Return ``file_id``, ``is_folder``, ``path`` and ``depth`` for every entry.

    Path and depth are null if the parent chain never reaches the root because of a missing parent, a parent
    that is a file, or a cycle. Only folders are resolved iteratively; files need one join to their parent's path.
    """
    parents = _resolve_folder_paths(entries).selectExpr(
        "file_id AS parent_id", "path AS parent_path", "depth"
    )
    return entries.join(parents, "parent_id", "left").selectExpr(
        "file_id",
        "is_folder",
        f"IF(parent_id = '{ROOT_ID}', title, parent_path || '/' || title) AS path",
        f"IF(parent_id = '{ROOT_ID}', 1, depth + 1) AS depth",
    )


def _resolve_folder_paths(entries: DataFrame) -> DataFrame:
    """Resolve folder paths by pointer doubling: each iteration prepends the partial path of a folder's ``ancestor``.

    This takes log2(depth) joins. If an iteration resolves no new folder, no deeper one is reachable and the
    loop stops, which also guarantees termination on cycles.
    """
    is_resolved = f"ancestor = '{ROOT_ID}'"
    folders = entries.where("is_folder AND parent_id IS NOT NULL").selectExpr(
        "file_id", "parent_id AS ancestor", "title AS path", "1 AS depth"
    )
    prev_resolved_count = 0
    while True:
        ancestors = folders.selectExpr(
            "file_id AS ancestor", "struct(ancestor, path, depth) AS above"
        )
        extended = folders.where(f"NOT {is_resolved}").join(ancestors, "ancestor")
        extended = extended.selectExpr(
            "file_id",
            "above.ancestor",
            "above.path || '/' || path",
            "above.depth + depth",
        )
        folders = checkpoint(
            folders.where(is_resolved).union(extended).hint("rebalance", "file_id")
        )
        resolved_count, pending_count = folders.selectExpr(
            f"count_if({is_resolved})", f"count_if(NOT {is_resolved})"
        ).first()
        if not pending_count or resolved_count == prev_resolved_count:
            return folders.where(is_resolved)
        prev_resolved_count = resolved_count
