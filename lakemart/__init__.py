"""lakemart: retail and marketplace data pipelines as Spark DataFrame jobs.

The package is organised by concern:

* ``sources``   -- readers and writers at the edges (Parquet tables, CSV, text files,
  the serving warehouse).
* ``operators`` -- reusable DataFrame -> DataFrame building blocks (dedupe, newest
  version, upsert, ranking, sketches, spatial nearest neighbours, reconciliation).
* ``functions`` -- column expressions (status rules, tiers, text cleaning, tokens).
* ``plans``     -- the jobs themselves: layers, retail marts, the marketplace fact
  and its reports, operations reports, models and retrieval.
* ``streaming`` -- Structured Streaming variants of the incremental jobs.
"""

__version__ = "0.1.0"


def _ship_to_workers() -> None:
    """Send this package's functions to Python workers by value.

    Pandas UDFs and ``mapInPandas`` tasks call functions defined here; pickling
    them by value means executors need not have the package installed or on
    their path (an installed copy works the same way).
    """
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_to_workers()
