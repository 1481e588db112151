"""Text preprocessing for language model training: filtering, deduplication and tokenization.

Unless documented otherwise, operators take DataFrames with ``doc_id`` and ``text`` columns.
``queries`` runs each operator on a directory of tables.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
