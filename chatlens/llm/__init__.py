"""Operators that turn a corpus of documents into training data for language models.

All operators handle edge cases the same way:

- A document has an integer ``doc_id`` and a ``text``. Null text is treated as an empty string.
- Rows with a null ``doc_id`` are dropped. Rows are deduplicated by ``doc_id``, keeping the one whose text sorts
  last. Ties are broken by the other columns, never by row order.
- Other columns are ignored or passed through, regardless of name. Empty input produces an empty result.

Intermediate tables are written under ``spark.checkpoint.dir``, so losing an executor loses only in-progress work.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
