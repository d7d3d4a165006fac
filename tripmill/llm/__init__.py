"""Text corpus preprocessing for language model training.

Operators take documents with ``doc_id`` and ``text`` columns. Unless documented otherwise, every
input row is a document and produces an output row, even if it is a duplicate or has a null id; null
text is treated as empty; extra columns are ignored regardless of their names, or passed through by
filter functions; and empty input produces an empty result.
"""

from pyspark import cloudpickle

import tripmill

# Pickle task functions by value so the library doesn't need to be installed on executors.
cloudpickle.register_pickle_by_value(tripmill)
