"""Text corpus preprocessing for language model training.

Operators take a DataFrame of documents with `doc_id` and `text` columns, plus `lang` and `source`
where required. Nothing else in benefold depends on this package.
"""

import sys

from pyspark import cloudpickle

# Serialize the code with each task, so the package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
