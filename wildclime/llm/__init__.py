"""Operators that prepare a text corpus for training language models.

Input documents have an integer ``doc_id`` and a ``text`` column. Unless documented otherwise:

- Null text is treated as empty, and text is never truncated. A single document is the largest
  unit a task must hold in memory.
- Each input row produces one output row, so duplicates are preserved and empty input produces
  empty output.
- Other columns pass through, including nulls. Result columns overwrite any with the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
