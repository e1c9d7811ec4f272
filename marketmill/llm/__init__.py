"""Text preparation for language-model training: extraction, filtering, deduplication, scoring and tokenization.

Unless documented otherwise, operators read an integer ``doc_id`` and a ``text`` column and ignore all other columns,
regardless of their names. Null text is treated as empty, every input row gets its own result even if it is a
duplicate, and empty input produces empty output. Words are delimited by ASCII whitespace.

Operators execute eagerly and store intermediate results in ``spark.checkpoint.dir``.
"""

from pyspark import cloudpickle

import marketmill

# Pickle this package by value, so executors only need the third-party dependencies installed.
cloudpickle.register_pickle_by_value(marketmill)
