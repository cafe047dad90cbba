"""Fault injection helpers that simulate a job failure at commit time."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from chatlens.sources.folders import HadoopFolder


class Stopped(Exception):
    pass


@contextmanager
def stop_at_commit(number: int = 1, after: bool = False):
    """Raise ``Stopped`` once all data for the given commit has been written.

    The failure occurs just before the commit is published, or just after if ``after`` is true.
    """
    original_claim = HadoopFolder.claim
    call_counter = count(1)

    def failing_claim(*args):
        if next(call_counter) != number:
            return original_claim(*args)
        if after:
            original_claim(*args)
        raise Stopped

    with patch.object(HadoopFolder, "claim", failing_claim):
        yield
