"""Corpus preparation for LLM training: filtering, deduplication, tokenization and sharding.

Operators take documents as a DataFrame with a bigint ``doc_id`` and a string ``text``. They read
only the columns they require, so additional columns can have any name.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that the library need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
