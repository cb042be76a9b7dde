"""Corpus preprocessing for language-model training: deduplication, filtering and tokenization.

Every operator takes a DataFrame with an id column and a text column, and reads no other column
unless documented. All operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- The output has one row per input row, so empty input produces empty output.
- Rows with the same id and text are duplicates of one document and get the same result.
  Rows that share only their id are different documents. Null is a valid id.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
