"""Jobs that prepare text corpora for training language models.

Each module holds one operator over a table of documents (or web pages) with
a general interface, and one job ``(spark, folder) -> DataFrame`` that applies
it to the stored table. Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Workers get this code with their tasks and needn't have the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
