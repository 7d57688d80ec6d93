"""Operations that prepare text corpora for language-model training."""

import sys

from pyspark import cloudpickle

# Functions travel to the executors with their code, so the library needs no installation there.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
