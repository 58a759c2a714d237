"""LLM training data preparation: cleaning, deduplication, source mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle task code by value so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
