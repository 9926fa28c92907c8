"""tripgrid: origin-destination trip analytics on Spark.

Validates and loads trip CSV files (batch or stream), quarantines bad records,
gives every trip geohash cells, a time-of-day bucket and a calendar week,
keeps incremental partial aggregates of similar trips and weekly volumes, and
answers report questions over them, with an auditable ingestion ledger built
from status events.

Everything is a function from DataFrames to DataFrames; reading and writing
happen only in ``tripgrid.sources`` and ``tripgrid.plans``.
"""

__version__ = "0.1.0"


def _pickle_by_value() -> None:
    # Functions that run on executors (pandas UDFs, the feed state function) are sent
    # by value, so executors need not have this package on their path.
    import sys

    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_pickle_by_value()
