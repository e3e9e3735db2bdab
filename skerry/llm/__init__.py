"""Text corpus preprocessing for LLM training. Nothing else in the library imports this package.

Documents are rows with ``doc_id`` and ``text``. Each operator selects only the columns it needs, so
extra input columns never collide with its internal column names.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
