"""Build customer profiles from set-top box viewing logs with PySpark.

This package re-exports the types that jobs take as arguments. The jobs themselves are in ``viewmart.jobs``
and ``viewmart.streaming``.
"""

from viewmart.functions.categories import AppMapping
from viewmart.functions.dates import DateWindow
from viewmart.operators.history import Dimension
from viewmart.operators.keyed_table import KeyedTable
from viewmart.session import cluster_session, local_session
from viewmart.sources.table import Table
from viewmart.streaming.runner import Run

__all__ = [
    "AppMapping",
    "DateWindow",
    "Dimension",
    "KeyedTable",
    "Run",
    "Table",
    "cluster_session",
    "local_session",
]
