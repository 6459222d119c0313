"""inkwell: compare how news outlets write, on Spark.

The library loads collections of articles (one JSON-lines file per outlet),
measures how often each outlet uses chosen keywords per thousand tokens, and
trains TF-IDF logistic-regression classifiers that separate two stance camps
or on-topic outlets from neutral ones.  Every step is a function over Spark
DataFrames, so the same code runs on a laptop and on a cluster.

Sub-packages:

* ``functions``  column expressions (tokenizer, outlet name, stable split, rates,
  feed-line parsing, hash buckets)
* ``sources``    readers, manifests, keyword lists and the article store
* ``operators``  DataFrame operators (token counts, keyword rates, cohorts,
  features, classifiers, corpus quality)
* ``plans``      end-to-end jobs that read a folder of tables and return a DataFrame
* ``streaming``  Structured Streaming jobs over a feed landing folder
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Ship the UDF helpers with each task, so executors need no installed copy.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
