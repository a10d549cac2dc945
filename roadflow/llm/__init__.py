"""Text corpus preparation for LLM training: filtering, deduplication, tokenization, archives.

Operators take a DataFrame with ``doc_id`` (an integer) and ``text``. Unless documented otherwise,
an operator treats null text as empty, produces a result for each duplicate row, returns empty
output for empty input, and overwrites any input column with the same name as an output column.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
