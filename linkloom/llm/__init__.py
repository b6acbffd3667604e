"""Operators that turn a raw corpus into training data for language models.

All operators follow these conventions:

- A document is a row with `doc_id` and `text`. Both are nullable, and ids need not be unique.
- Rows with the same id and text are duplicates of one document. Per-document results have one row per input row.
- When choosing between documents, the smallest id is preferred, null ids sort last, and the text digest breaks ties.
- Operators read only the columns they specify, so other columns may have any name. Filters preserve the input
  columns; an operator that adds columns overwrites existing ones with the same name.
- Texts are always processed in full, regardless of length.
- An empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle these modules by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
