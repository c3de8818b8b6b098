"""Prepare text for training language models: extract, score, deduplicate, decontaminate, shard and tokenize.

Document operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise:

* null text is treated as an empty string, and text is never truncated;
* ids may be null or duplicated, and each input row produces one output row;
* extra columns never affect the result, and any that share a name with an output column are overwritten;
* empty input produces an empty DataFrame with the usual output schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
