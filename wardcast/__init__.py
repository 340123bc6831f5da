"""Wardcast: Spark pipelines that build weekly and daily forecasts from raw crime reports.

``functions`` provides column expressions, ``sources`` reads and writes tables, ``operators`` provides
DataFrame transformations, and ``models`` trains, persists and explains models. ``plans`` and
``streaming`` compose these into jobs that take a SparkSession and a data directory.
"""

from wardcast.models.daily_forecasters import SeriesColumns
from wardcast.models.features import Features
from wardcast.models.workbench import Workbench
from wardcast.runtime import build_session
from wardcast.sources.tables import read_all_tables, read_table
from wardcast.sources.warehouse import Warehouse

__all__ = [
    "Features",
    "SeriesColumns",
    "Warehouse",
    "Workbench",
    "build_session",
    "read_all_tables",
    "read_table",
]

__version__ = "0.1.0"
