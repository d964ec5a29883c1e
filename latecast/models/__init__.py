"""Training, tuning, persistence and scoring of delay models.

Spark ML limits tree depth to 30, lacks random split thresholds, Newton leaf values and leaf-wise
growth, and needs a separate chain of jobs for each of the 972 fits in a hyperparameter search. The
learners are therefore implemented as Spark aggregations and grouped operations over one typed
table, using small Arrow kernels. Their code is pickled by value and shipped with the tasks, so this
package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
