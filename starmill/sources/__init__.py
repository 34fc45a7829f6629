"""Data sources and sinks: raw tables, folders of CSV files, ZIP archives and databases."""

import sys

from pyspark import cloudpickle

# The few functions that run on executors are defined in this package. Pickle them by value so that
# the library does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
