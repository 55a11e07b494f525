"""Spark jobs for mobile app marketing and product analytics.

Raw exports are read from a :class:`Landing` and upserted into :class:`Warehouse` tables
using the settings of a :class:`Run`. Reports are built from those tables.
"""

from tallyhouse.session import build_session
from tallyhouse.settings import DateRange, Exclusions, Run
from tallyhouse.sources.landing import Landing
from tallyhouse.warehouse.table import Warehouse

__all__ = ["DateRange", "Exclusions", "Landing", "Run", "Warehouse", "build_session"]
