"""Text preprocessing for language model training: extraction, filtering, deduplication, mixing and tokenization.

Documents are rows with an integer `doc_id` and a `text`. Throughout the package, null text is treated as empty, and
words are delimited by ASCII whitespace. Ids may be null or duplicated: each row is a separate document.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so executors don't need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
