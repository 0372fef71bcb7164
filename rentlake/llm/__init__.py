"""Large-scale operations for building language-model training data.

Each module holds one operator (a function over DataFrames with its own general
interface) and the job that applies it to a folder of tables. Nothing else in the
library imports this package.
"""

import sys

from pyspark import cloudpickle

# Functions that run on executors are shipped by value: no install is needed there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
