"""Operators that turn a table of documents into training data for language models.

Every operator reads the columns ``doc_id`` (an integer) and ``text``, processes whole texts and ignores all other
columns, regardless of their names. Null text is treated as empty, and invalid UTF-8 bytes are treated as U+FFFD.

- Cleaning: ``toxicity``, ``exact_duplicates``, ``near_duplicates``, ``decontamination``.
- Annotating: ``secret_scan``, ``licenses``, ``language_id``, ``language_model``.
- Writing: ``packing``, ``training_order``.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
