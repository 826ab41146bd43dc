"""courier: email-archive analytics on Apache Spark.

The library turns raw message files, or a mail store's journal of parsed
messages, into a typed email table and answers three questions over it:
who receives the most direct mail, who sends the most broadcasts, and which
messages were answered fastest.  Every operator is a lazy function from
DataFrames to DataFrames, so Catalyst plans the whole job.

Sub-packages:

* ``courier.sources``   - file listings, manifests, the journal, table sinks
* ``courier.functions`` - column expressions for headers, addresses, dates
* ``courier.operators`` - ingest, traffic counts, response matching, threads
* ``courier.plans``     - end-to-end batch jobs and reports
* ``courier.streaming`` - Structured Streaming versions of the jobs
"""

__version__ = "0.1.0"


def _ship_by_value() -> None:
    """Pickle this package's functions by value so executors need no installed copy."""
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_by_value()
