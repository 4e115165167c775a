"""Operations that prepare text for language-model training.

Each module holds one operator on a DataFrame; :mod:`episample.llm.queries` applies them
to a folder of tables. Nothing else in the library imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions travel to the executors whole, so the package need not be installed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
