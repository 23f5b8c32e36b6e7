"""Text corpus preprocessing for language model training.

Document operators take a DataFrame with doc_id and text columns and follow these conventions:

- Null text is treated as an empty string. Texts are never truncated, regardless of length.
- Documents are ordered by doc_id, nulls last. This order determines which duplicate comes first.
- Rows with the same doc_id and text are duplicates of one document and get the same result.
  Rows with the same doc_id but different text are distinct documents, ordered by text hash.
- Other columns are never read. When passed through, they are overwritten by any output column
  with the same name.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
