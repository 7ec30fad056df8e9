"""Text corpus preparation for LLM training: extraction, filtering, deduplication, mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
