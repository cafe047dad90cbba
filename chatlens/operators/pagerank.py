"""Vectorized PageRank for a batch of small, independent graphs.

This module is pickled by value for executors, so it must not import other modules from this package.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def rank_chats(
    iterations: int, damping: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute PageRank from ``chat_id, edges`` rows, yielding ``chat_id, user_id, score``. Repeated edges add weight."""
    for batch in filter(len, batches):
        edges = batch["edges"].flatten()
        edge_chat_idx = np.repeat(
            np.arange(len(batch)), batch["edges"].value_lengths().to_numpy()
        )
        endpoints = np.concatenate(
            [edges.field("source").to_numpy(), edges.field("target").to_numpy()]
        )
        users, endpoint_user_idx = np.unique(endpoints, return_inverse=True)
        nodes, node_idx = np.unique(
            np.tile(edge_chat_idx, 2) * len(users) + endpoint_user_idx,
            return_inverse=True,
        )
        chat_idx, user_idx = np.divmod(nodes, len(users))
        source, target = np.split(node_idx, 2)

        chat_size = np.bincount(chat_idx)[chat_idx]
        out_weight = np.bincount(source, minlength=len(nodes))
        score = 1 / chat_size
        for _ in range(iterations):
            contributions = np.bincount(
                target, score[source] / out_weight[source], len(nodes)
            )
            dangling_mass = np.bincount(chat_idx, score * (out_weight == 0))[chat_idx]
            score = (1 - damping) / chat_size + damping * (
                contributions + dangling_mass / chat_size
            )
        yield pa.record_batch(
            {
                "chat_id": batch["chat_id"].take(chat_idx),
                "user_id": users[user_idx],
                "score": score,
            }
        )
