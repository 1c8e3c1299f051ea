"""Enrich payments with customer, merchant, device and browsing data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    get,
    inline,
    lit,
    sort_array,
    struct,
    transform,
    try_divide,
    unix_micros,
)

from riskflow.functions.arithmetic import great_circle_km, indicator
from riskflow.functions.times import to_micros, utc_date
from riskflow.operators.frames import (
    TimeFrame,
    FrameSum,
    count_distinct_items,
    with_frame_aggregates,
)
from riskflow.operators.joins import as_of_join, lookup_join
from riskflow.operators.reshape import with_columns_evaluated_once, spread_out
from riskflow.sources.schemas import TIME
from riskflow.workspace import materialize


def with_profiles(
    df: DataFrame,
    profiles_df: DataFrame,
    merchants_df: DataFrame,
    source: DataFrame | None = None,
) -> DataFrame:
    """Left-join user profile and merchant columns to each payment. Unmatched ids get nulls.

    See ``lookup_join`` for ``source``.
    """
    source = df if source is None else source
    return lookup_join(
        lookup_join(df, profiles_df, ["user_id"], source=source),
        merchants_df,
        ["merchant_id"],
        source=source,
    )


def with_location_features(enriched_df: DataFrame) -> DataFrame:
    """Add ``account_age_days``, ``is_abroad`` and ``distance_km`` to the result of ``with_profiles``."""
    return enriched_df.withColumns(
        {
            "account_age_days": datediff(utc_date(TIME), "signup_date"),
            "is_abroad": col("location_country") != col("home_country"),
            "distance_km": great_circle_km(
                "home_latitude", "home_longitude", "latitude", "longitude"
            ),
        }
    )


def with_latest_report(
    df: DataFrame,
    reports_df: DataFrame,
    fields: Sequence[str],
    source: DataFrame | None = None,
) -> DataFrame:
    """Add the id, timestamp and ``fields`` of the device's latest parsed report as of the payment time.

    See ``as_of_join`` for ``source``.
    """
    columns = ["report_id", "reported_at", *fields]
    return as_of_join(
        df,
        reports_df,
        ["device_id"],
        unix_micros(TIME),
        unix_micros("reported_at"),
        columns,
        source,
    )


def _page_view_events(sessions_df: DataFrame, span: timedelta) -> DataFrame:
    """Explode sessions into one row per timestamped page view.

    ``opens`` and ``closes`` flag the first and last view of each run of a session's views at most ``span`` apart.
    """
    sorted_views = sort_array(
        F.filter("page_views", lambda view: view["viewed_at"].isNotNull())
    )

    def build_event(view: Column, index: Column) -> Column:
        def is_boundary(neighbour_index: Column) -> Column:
            gap = unix_micros(
                get("_views", neighbour_index)["viewed_at"]
            ) - unix_micros(view["viewed_at"])
            return coalesce(F.abs(gap) > to_micros(span), lit(True))

        return struct(
            view["viewed_at"].alias(TIME),
            indicator(view["page_kind"] == "checkout").alias("_checkout"),
            view["dwell_ms"].alias("_dwell"),
            is_boundary(index - 1).alias("opens"),
            is_boundary(index + 1).alias("closes"),
        )

    views_df = with_columns_evaluated_once(
        spread_out(sessions_df.dropna(subset=["user_id"])), {"_views": sorted_views}
    )
    return views_df.select("user_id", inline(transform("_views", build_event)))


def with_recent_browsing(
    df: DataFrame, sessions_df: DataFrame, span: timedelta
) -> DataFrame:
    """Aggregate the user's page views over the ``span`` leading up to each payment.

    Adds ``view_count``, ``session_count``, ``checkout_views`` and ``avg_dwell_ms``. Views and
    payments are unioned into one timeline per user, so bot traffic cannot cause a join explosion.
    """
    frame = TimeFrame(span)
    aggregates = {
        "view_count": FrameSum(indicator(col("_checkout").isNotNull()), frame),
        "session_count": count_distinct_items(frame),
        "checkout_views": FrameSum(col("_checkout"), frame),
        "_dwell_total": FrameSum(col("_dwell"), frame),
        "_dwell_count": FrameSum(indicator(col("_dwell").isNotNull()), frame),
    }
    browsing_df = with_frame_aggregates(
        df,
        "user_id",
        TIME,
        aggregates,
        materialize(_page_view_events(sessions_df, span)),
    )
    return browsing_df.withColumn(
        "avg_dwell_ms", try_divide("_dwell_total", "_dwell_count")
    ).drop("_dwell_total", "_dwell_count")
