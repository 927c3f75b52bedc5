"""Text corpus preparation for language-model training: filtering, deduplication, mixing and token output.

The operators take a DataFrame of documents with `doc_id` and `text`, and share these conventions:

- Null text is treated as an empty string.
- A row is identified by the combination of its id and text. Null ids sort last.
- Per-document results have one row per input row, so duplicate rows are preserved.
- Other columns never affect the result, regardless of name. Filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need the third-party libraries but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
