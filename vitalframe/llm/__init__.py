"""Corpus preparation for language-model training: filtering, de-duplication, tokenising, packing, sharding."""

import os
import sys

from pyspark import cloudpickle

# Python workers import this package where PYTHONPATH offers it, and so keep
# loaded tokenizers from task to task; elsewhere its functions travel by value.
_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
if _ROOT not in map(os.path.abspath, filter(None, os.environ.get("PYTHONPATH", "").split(os.pathsep))):
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
