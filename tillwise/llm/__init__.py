"""Operators that turn a raw text corpus into training data for language models.

A document table has an integer ``doc_id`` and a ``text`` column. Per-document operators are column
functions, so they leave all other columns unchanged, regardless of name. Invalid UTF-8 bytes are
decoded as the Unicode replacement character.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and Arrow but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
