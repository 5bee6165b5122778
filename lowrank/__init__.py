"""lowrank: probabilistic principal components fitted by expectation-maximisation on Spark.

The library reads numeric matrices (dense profile rows, delimited text, attribute-relation
files, sparse entry tables), validates them, computes distributed matrix statistics, fits
probabilistic PCA by EM and writes the components and reduced rows.  Every pass over rows is
a Spark job; the driver only runs the small recurrence on aggregates whose size does not
depend on the number of rows.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Functions that run inside Spark tasks (Arrow batch steps, grouped fits) are shipped with
# their code, so executors need no installed copy of this package.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
