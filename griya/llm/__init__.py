"""Operators that prepare text corpora for language-model training.

They share these conventions:

- A corpus is a DataFrame with an integer ``doc_id`` column and a ``text`` column. Operators read only
  the columns they name, so extra columns cannot cause name collisions.
- Null text is treated as an empty string, and empty input produces an empty result.
- Row-level operators return every row. Cross-row operators drop rows with a null id, since these cannot
  be referenced, and treat rows with the same id as versions of the same document. When deduplicating
  by id, they keep the row with the longest text. Manifests, suffix-array deduplication and tokenizer
  alignment instead treat every row as a separate record.
- Documents are never split, so task memory scales with the longest document in the task.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
