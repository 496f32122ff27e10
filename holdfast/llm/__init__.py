"""Operators that turn a raw text corpus into training data for language models.

Documents are rows with ``doc_id`` and ``text``. Every operator passes other columns through, and
added columns overwrite existing ones of the same name. Operators trigger Spark jobs eagerly and
write intermediate tables to ``spark.checkpoint.dir``. Most scan their input more than once, so it
should be materialized first.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
