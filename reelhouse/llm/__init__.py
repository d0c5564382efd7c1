"""Training-data operators over document tables: cleaning, de-duplication,
scanning, mixing and sharding.  Each module holds one operator; ``queries``
applies them to a folder of tables."""

import sys

from pyspark import cloudpickle

# Tasks get this package's functions with the job, so executors need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
