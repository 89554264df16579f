"""tessera: table profiling, survey tabulation, text features, splits, classifiers and
evaluation as composable Spark DataFrame jobs.

Every public function takes and returns DataFrames (or Columns) and stays lazy unless its
docstring says it writes or fits something.
"""

__version__ = "0.1.0"
