"""Preparation of text corpora for training language models.

Each module holds one operator; :mod:`starmill.llm.queries` applies them to a
folder of tables. The code that runs inside Python workers travels with its
tasks, so executors need numpy, pyarrow, xxhash and tokenizers but not this
package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
