"""Text preprocessing for language-model training: filtering, deduplication, redaction, tokenization and packing.

Operators take a DataFrame with ``doc_id`` and ``text``. Nothing else in riskflow depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
