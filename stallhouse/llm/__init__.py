"""Operators that prepare a text corpus for language model training.

Documents have an integer ``doc_id`` and a ``text``; pages have an integer ``page_id``, a ``url``
and ``html``. Unless documented otherwise, all operators handle edge cases the same way:

- Null text is treated as empty. Text is never truncated, regardless of length.
- A null id, source or language is treated as a regular value, with null-safe equality.
- Duplicate rows are counted separately, and each produces its own result.
- An empty input yields an empty result with the usual schema.
- Reports read only the columns they need, so extra columns cannot collide with their output.
  Filters return all input columns unchanged, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
