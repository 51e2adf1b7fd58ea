"""Every job and report as a function of a session and a data folder, returning one DataFrame.

A job run this way writes to a new warehouse in the cluster's checkpoint folder and starts from the data
folder's `dim_category` and `products`. That makes it a trial run: it shows what the job would leave in
the real tables without touching them.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfloom.queries import captures, categories, files, jobs, products, streams

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Every query by its name."""
    return {
        name: function
        for module in (jobs, streams, captures, files, categories, products)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__["return"] is DataFrame
    }
