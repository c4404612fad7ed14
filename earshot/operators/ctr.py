"""Click-through rate (CTR) metrics.

Recipients and clicks are aggregated per segment and then summed over the routes. This avoids
building the full send list, which has one row per notification and recipient.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    struct,
    try_divide,
    when,
)

from earshot.functions.rates import null_to_zero, wilson_lower_bound
from earshot.operators.cleaning import (
    filter_dated_clicks,
    get_known_notifications,
    with_day,
)
from earshot.operators.joins import join_lookup
from earshot.operators.listening import select_top_artist
from earshot.operators.ranking import add_row_positions
from earshot.operators.targeting import count_segment_users
from earshot.sources.workspace import materialize

TOP_NOTIFICATIONS = 5

_ROUTE_KEYS = ["notify_id", "segment_id"]


def clickers(clicks: DataFrame) -> DataFrame:
    """Return the distinct ``notify_id, user_id`` pairs."""
    return clicks.select("notify_id", "user_id").distinct()


def get_first_click_days(clicks: DataFrame, *keys: str) -> DataFrame:
    """Return the earliest valid click date per key as ``day``."""
    return with_day(clicks, "click_date").groupBy(*keys).agg(F.min("day").alias("day"))


def infer_send_days(clicks: DataFrame) -> DataFrame:
    """Infer ``send_day`` per ``notify_id`` from its first click, since sends are not logged."""
    return get_first_click_days(clicks, "notify_id").withColumnRenamed(
        "day", "send_day"
    )


def _count_clickers_per_segment(clicks: DataFrame, segments: DataFrame) -> DataFrame:
    segment_clickers = join_lookup(clickers(clicks), segments, "user_id")
    return segment_clickers.groupBy(*_ROUTE_KEYS).agg(count("*").alias("click_users"))


def count_route_responses(
    routes: DataFrame, segments: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Add each route's segment size (``sent_users``) and distinct clickers (``click_users``)."""
    return (
        routes.join(count_segment_users(segments), "segment_id")
        .join(_count_clickers_per_segment(clicks, segments), _ROUTE_KEYS, "left")
        .select(
            *routes.columns,
            col("user_count").alias("sent_users"),
            null_to_zero("click_users").alias("click_users"),
        )
    )


def _pooled_ctr_aggregates() -> list[Column]:
    sent = F.sum("sent_users")
    clicked = F.sum("click_users")
    return [
        sent.alias("sent_users"),
        clicked.alias("click_users"),
        (clicked / sent).alias("ctr"),
    ]


def compute_ctr_by_users(responses: DataFrame, *keys: str) -> DataFrame:
    """Compute CTR as distinct clickers divided by recipients, per notification and ``keys``."""
    return responses.groupBy("notify_id", *keys).agg(*_pooled_ctr_aggregates())


def compute_ctr_by_click_rows(
    routes: DataFrame, segments: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Compute CTR per notification as dated click rows divided by send rows.

    Expects routes from ``audience.route_with_unmatched``. An unmatched route counts as one send.
    Clicks are not deduplicated, so the rate may exceed 1. ``click_cnt`` and ``ctr`` are null for
    notifications without clicks.
    """
    clicks_per_user = (
        filter_dated_clicks(clicks).groupBy("notify_id", "user_id").count()
    )
    clicks_per_segment = (
        join_lookup(clicks_per_user, segments, "user_id")
        .groupBy(*_ROUTE_KEYS)
        .agg(F.sum("count").alias("click_rows"))
    )
    sent = F.sum(coalesce("user_count", lit(1)))
    clicked = F.sum("click_rows")
    return (
        routes.join(count_segment_users(segments), "segment_id", "left")
        .join(clicks_per_segment, _ROUTE_KEYS, "left")
        .groupBy("notify_id")
        .agg(
            sent.alias("user_send_count"),
            clicked.alias("click_cnt"),
            (clicked / sent).alias("ctr"),
        )
    )


def ctr_sort_keys() -> list[Column]:
    """Return ascending sort keys: highest ``ctr`` first, nulls last, ties by ``notify_id``."""
    return [col("ctr").isNull(), -col("ctr"), col("notify_id")]


def collect_in_ctr_order(value: Column) -> Column:
    """Aggregate ``value`` into an array ordered by ``ctr_sort_keys``. Use on top-N rows only."""
    entry = struct(struct(*ctr_sort_keys()).alias("order"), value.alias("value"))
    return sort_array(collect_list(entry))["value"]


def get_top_notifications(
    rates: DataFrame, top_n: int = TOP_NOTIFICATIONS
) -> DataFrame:
    """Return the ``top_n`` notifications with the highest CTR."""
    return rates.orderBy(*ctr_sort_keys()).limit(top_n)


def summarise_top_ctr(top_rates: DataFrame, *keys: str) -> DataFrame:
    """Aggregate the top rates into ``notify_ids`` and unweighted ``mean_ctr``, overall or per key."""
    return top_rates.groupBy(*keys).agg(
        collect_in_ctr_order(col("notify_id")).alias("notify_ids"),
        avg("ctr").alias("mean_ctr"),
    )


def rank_by_wilson_lower_bound(rates: DataFrame) -> DataFrame:
    """Rank notifications by the Wilson ``lower_bound`` of their CTR, as a 1-based ``place``."""
    lower_bound = wilson_lower_bound("click_users", "sent_users").alias("lower_bound")
    scored = rates.select("notify_id", "sent_users", "click_users", lower_bound)
    ranked, _ = add_row_positions(scored, [desc("lower_bound"), "notify_id"])
    return ranked.select(
        *scored.columns, (col("position") + 1).cast("int").alias("place")
    )


def compute_ctr_per_artist(responses: DataFrame) -> DataFrame:
    """Compute CTR per artist and notification, pooled over all of the artist's segments."""
    return responses.groupBy("artist_id", "notify_id").agg(
        count("*").alias("segment_count"), *_pooled_ctr_aggregates()
    )


def compute_ctr_per_segment(
    targets: DataFrame, subjects: DataFrame, segments: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Compute the fraction of each segment's pushes that were clicked, or null if it has none."""
    totals = (
        count_segment_users(segments)
        .join(targets, "segment_id", "left")
        .join(subjects, "artist_id", "left")
        .join(_count_clickers_per_segment(clicks, segments), _ROUTE_KEYS, "left")
        .groupBy("segment_id", "artist_id", "user_count")
        .agg(
            count("notify_id").alias("notifications"),
            null_to_zero(F.sum("click_users")).alias("clicked_pushes"),
        )
    )
    push_count = col("user_count") * col("notifications")
    return totals.withColumn("ctr", try_divide("clicked_pushes", push_count))


def compute_audience_overlap(
    routes: DataFrame, subjects: DataFrame, segments: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Compute each notification's clicker ``recall`` and its ``lift`` over sending to all users."""
    is_sent = col("user_count").isNotNull()
    segment_counts = routes.join(count_segment_users(segments), "segment_id").join(
        _count_clickers_per_segment(clicks, segments), _ROUTE_KEYS, "full"
    )
    counts = (
        get_known_notifications(subjects)
        .join(segment_counts, "notify_id", "left")
        .groupBy("notify_id")
        .agg(
            null_to_zero(F.sum("user_count")).alias("sent_users"),
            null_to_zero(F.sum("click_users")).alias("clickers"),
            null_to_zero(F.sum(when(is_sent, col("click_users")))).alias(
                "reached_clickers"
            ),
        )
    )
    recall = try_divide("reached_clickers", "clickers")
    sent_share = try_divide("sent_users", segments.groupBy().count().scalar())
    return counts.withColumns(
        {"recall": recall, "lift": try_divide(recall, sent_share)}
    )


def compute_cumulative_ctr_by_day(
    routes: DataFrame, segments: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Compute first-time clickers among recipients and cumulative CTR per notification and day."""
    sent_users = F.sum("user_count").over(Window.partitionBy("notify_id"))
    route_sizes = routes.join(count_segment_users(segments), "segment_id").withColumn(
        "sent_users", sent_users
    )
    first_clicks = get_first_click_days(clicks, "notify_id", "user_id")
    daily_clickers = (
        join_lookup(first_clicks, segments, "user_id")
        .groupBy(*_ROUTE_KEYS, "day")
        .count()
        .join(route_sizes, _ROUTE_KEYS)
        .groupBy("notify_id", "sent_users", "day")
        .agg(F.sum("count").alias("new_clickers"))
    )
    cumulative_clickers = F.sum("new_clickers").over(
        Window.partitionBy("notify_id").orderBy("day")
    )
    return daily_clickers.select(
        "notify_id",
        col("day").alias("click_day"),
        "new_clickers",
        (cumulative_clickers / col("sent_users")).alias("cumulative_ctr"),
    )


def compute_backtest_ctr(
    target_history: DataFrame,
    subjects: DataFrame,
    segments: DataFrame,
    clicks: DataFrame,
) -> DataFrame:
    """Backtest CTR with the targets from ``targeting.build_target_history`` as of ``send_day``."""
    send_day = col("send_day")
    until = col("until")
    routes = (
        subjects.join(infer_send_days(clicks), "notify_id")
        .join(target_history, "artist_id")
        .filter((col("since") < send_day) & (until.isNull() | (send_day <= until)))
        .select(*_ROUTE_KEYS, "send_day")
    )
    return compute_ctr_by_users(
        count_route_responses(routes, segments, clicks), "send_day"
    )


def compute_favourite_artist_ctr(
    user_listens: DataFrame, subjects: DataFrame, clicks: DataFrame
) -> DataFrame:
    """Compute CTR without segmentation, notifying each user only about their top artist."""
    artist_as_segment = col("artist_id").alias("segment_id")
    favourites = materialize(
        select_top_artist(user_listens, "user_id").select("user_id", artist_as_segment)
    )
    routes = subjects.select("notify_id", artist_as_segment)
    return compute_ctr_by_users(count_route_responses(routes, favourites, clicks))
