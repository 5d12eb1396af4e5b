"""Operators that prepare a text corpus for training language models.

They take DataFrames with ``doc_id`` and ``text`` columns. Null text is always treated as an empty string.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy, PyArrow and SentencePiece installed but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
