"""Prepares a text corpus for language model training.

Every operator takes a DataFrame with an integer ``doc_id`` and a string ``text``. Unless its
docstring says otherwise:

- null text is treated as an empty string, and text is never truncated;
- ids may be null or duplicated, and empty input produces empty output;
- other columns are never read. Output columns overwrite input columns of the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors only need its dependencies installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
