"""Operators that prepare a text corpus for training language models.

Nothing else in the library imports this package. Its task functions are pickled by value, so
executors need numpy, pyarrow and the tokenizer libraries, but don't need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
