"""Default date boundaries for splitting tables. Every job accepts overrides as arguments."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence
from datetime import date
from itertools import groupby

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskflow.functions.times import utc_midnight
from riskflow.sources.files import days_predicate
from riskflow.sources.schemas import TIME

# Payments before this date are used for training and baselines; the rest are scored and compared.
CUTOFF = date(2025, 4, 9)
# Production release date of the first model version.
FIRST_RELEASE_DATE = date(2025, 4, 2)
# Ingestion dates on which a new incremental load begins.
LOAD_STARTS = (date(2025, 4, 2), date(2025, 4, 9))
# The Mondays on which the model is retrained.
WEEK_STARTS = (
    date(2025, 3, 24),
    date(2025, 3, 31),
    date(2025, 4, 7),
    date(2025, 4, 14),
)


def split_by_date(df: DataFrame, cutoff: date) -> tuple[DataFrame, DataFrame]:
    """Split rows into those before the UTC cutoff date and those on or after it, dropping null timestamps."""
    return df.filter(col(TIME) < utc_midnight(cutoff)), df.filter(
        col(TIME) >= utc_midnight(cutoff)
    )


def split_into_loads(
    df: DataFrame, days: Sequence[date], start_dates: Sequence[date]
) -> list[DataFrame]:
    """Split rows ingested on the given UTC days into ordered loads, starting a new load at each of ``start_dates``."""
    loads = groupby(
        sorted(days), key=lambda day: bisect_right(sorted(start_dates), day)
    )
    return [
        df.filter(days_predicate("ingested_at", load_days)) for _, load_days in loads
    ]
