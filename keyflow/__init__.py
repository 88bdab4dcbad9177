"""keyflow: keyed stream and table analytics on Apache Spark.

The package is a set of DataFrame-to-DataFrame functions for keyed event data
such as sensor readings, text lines and JSON messages. Every operator works on
batch DataFrames and, where Spark allows, on streaming DataFrames too.

Layout:

* ``keyflow.functions``  column expressions: parsing, tokenizing, hashing, codecs
* ``keyflow.operators``  relational operators: filters, routes, aggregates,
  windows, top-n, ordered scans, watermarks, alerts and change logs
* ``keyflow.sources``    readers for tables, text files, CSV files and topics
* ``keyflow.sinks``      writers for files, topics, JDBC tables and search indexes
* ``keyflow.streaming``  stateful streaming processors and a run helper
* ``keyflow.plans``      complete jobs, each a function of (spark, data_dir)
"""

__version__ = "0.1.0"


def _ship_functions_by_value() -> None:
    """Let Spark tasks run this package's Python functions without installing it.

    Grouped-map and pandas functions defined here are pickled by value, with
    the helpers they call, instead of by module reference.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_functions_by_value()
