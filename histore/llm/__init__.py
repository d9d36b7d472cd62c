"""Text corpus preparation for language model training: filter, deduplicate, score, mix, pack and shard.

Operators take a DataFrame of documents and return it with their output columns added. An output column overwrites
an input column of the same name, and all other columns pass through. Nothing else in the library depends on this
package.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors need NumPy and PyArrow but do not need this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
