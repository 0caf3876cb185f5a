"""Run a set of publishers, publishing every due indicator exactly once.

A run drafts all posts, resolves which to publish, and then writes in this order: chart points, reports,
publisher state, the publication log. Every write is idempotent, and the log is populated from the stored
reports, so a run interrupted at any point can be resumed by rerunning it. Finally, the run records each
indicator's status and reason.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import Future
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, isnull, lit, struct, when

from releasedesk.functions.frames import FRAME_COLUMNS
from releasedesk.jobs import JobPool, run_concurrently
from releasedesk.operators.skew import salted_lookup
from releasedesk.operators.union import union_all, union_labelled
from releasedesk.operators.wanted import filter_by_keys
from releasedesk.plans.charts.points import CHART_KEY
from releasedesk.plans.outputs import OutputStore
from releasedesk.plans.publishers.base import (
    ALREADY_PUBLISHED,
    ERROR,
    PUBLISHED,
    Publisher,
    hold_status,
)
from releasedesk.storage.scratch import materialize_as_parquet, scratch_scope

_logger = logging.getLogger(__name__)

POST_COLUMNS = ("indicator", "last_date", "title", "subtitle", "body")

# The single outcome row recorded for a failed publisher.
_FAILURE_OUTCOME_SQL = f"""SELECT :publisher AS publisher, bigint(NULL) AS entry_id, string(NULL) AS indicator,
    '{ERROR}' AS status, 'unreadable_input' AS reason, string(NULL) AS body"""

# Delivers posts. Returns None if all were delivered, otherwise the ``indicator`` of each delivered post.
DeliveryCallback = Callable[[DataFrame], DataFrame | None]


@dataclass(frozen=True)
class RunResult:
    """Results by publisher: each scheduled indicator's figures, ``status`` and ``body``, or the exception raised.

    ``recorded`` holds this run's rows in the outcomes table, where every status except published has a ``reason``.
    """

    outcomes: dict[str, DataFrame]
    failures: dict[str, Exception]
    recorded: DataFrame


@dataclass(frozen=True)
class _RunProgress:
    """State from earlier runs: ``logged`` indicators and the day's stored ``reports`` (None if none are unlogged)."""

    logged: DataFrame
    reports: DataFrame | None


def run_publishers(
    publishers: Sequence[Publisher],
    outputs: OutputStore,
    deliver: DeliveryCallback | None = None,
    all_figures: bool = False,
) -> RunResult:
    """Run the publishers against a shared log; earlier publishers take precedence for duplicate indicators.

    Unless ``all_figures`` is set, no data is loaded for indicators that are not due, are already logged or reuse a
    report stored by an earlier run, so their outcomes have no figures. A publisher with unreadable input is recorded
    in ``failures`` without affecting the others. ``deliver`` receives the day's stored reports that are not yet
    logged. Only delivered reports are logged, so the next run for that day retries the rest.
    """
    first = publishers[0]
    if any(
        (other.run_day, other.once_a_month) != (first.run_day, first.once_a_month)
        for other in publishers
    ):
        raise ValueError(
            "the publishers of one run must share their run day and how often they publish"
        )

    spark = outputs.folder.spark
    with scratch_scope(spark) as persist:
        with JobPool(spark, threads=len(publishers) + 2) as pool:
            logged_future = pool.submit(_get_logged_indicators, first, outputs)
            progress_future = (
                None
                if all_figures
                else pool.submit(_load_progress, outputs, first.run_day, logged_future)
            )
            draft_futures = {
                publisher.name: pool.submit(
                    _build_drafts, publisher, outputs, progress_future
                )
                for publisher in publishers
            }
        logged = logged_future.result()
        failures = {
            name: error
            for name, future in draft_futures.items()
            if (error := future.exception())
        }
        for name, error in failures.items():
            _logger.error("Publisher %s is left out of the run", name, exc_info=error)
        outcome_dfs = [
            spark.sql(_FAILURE_OUTCOME_SQL, {"publisher": name}) for name in failures
        ]
        outcomes = {}
        if active_publishers := [
            publisher for publisher in publishers if publisher.name not in failures
        ]:
            posts = {
                publisher.name: draft_futures[publisher.name].result()
                for publisher in active_publishers
            }
            resolved_posts = persist(
                resolve_post_statuses(_union_drafts(posts), logged)
            )
            outcomes = _publish(
                active_publishers,
                posts,
                resolved_posts,
                outputs,
                progress_future.result().reports if progress_future else None,
            )
            outcome_dfs.append(resolved_posts)
        _deliver_and_log(outputs, first.run_day, deliver)
    return RunResult(
        outcomes,
        failures,
        outputs.outcomes.append(first.run_day, union_all(outcome_dfs)),
    )


def resolve_post_statuses(posts: DataFrame, logged: DataFrame) -> DataFrame:
    """Assign each post a ``status`` and ``reason``, and null out the body of unpublished posts.

    Posts are deduplicated by indicator. Logged indicators take precedence, then posts without a ``hold``,
    ordered by publisher position (``turn``) and ``entry_id``. A match in the log or from an earlier publisher
    overrides a post's own hold; a match from the same publisher does not.
    """
    candidates = union_all(
        [
            posts.filter("hold IS NULL").select("indicator", "turn", "entry_id"),
            logged.selectExpr("indicator", "-1 AS turn"),
        ]
    )
    owners = candidates.groupBy("indicator").agg(
        expr("min(struct(turn, entry_id)) AS owner")
    )
    final_hold = (
        when(expr("owner.turn < 0"), hold_status(ALREADY_PUBLISHED, "logged"))
        .when(expr("owner.turn < turn"), hold_status(ALREADY_PUBLISHED, "duplicate"))
        .when(isnotnull("hold"), col("hold"))
        .when(
            expr("NOT owner.entry_id <=> entry_id"),
            hold_status(ALREADY_PUBLISHED, "duplicate"),
        )
    )
    return (
        salted_lookup(posts, owners, ["indicator"], spread_by="entry_id", how="left")
        .withColumn("hold", final_hold)
        .selectExpr(
            "* EXCEPT (owner, hold, body)",
            f"nvl(hold.status, '{PUBLISHED}') AS status",
            "hold.reason",
            "if(hold IS NULL, body, NULL) AS body",
        )
    )


def chart_points(
    publishers: Sequence[Publisher], posts: Mapping[str, DataFrame]
) -> DataFrame:
    """Build chart points for each publisher's posts that have frame data."""

    def build_publisher_points(publisher: Publisher) -> DataFrame:
        publisher_posts = (
            posts[publisher.name]
            .filter("dates IS NOT NULL")
            .withColumn("publisher", lit(publisher.name))
        )
        input_columns = {
            *CHART_KEY,
            "entry_id",
            *publisher.chart_columns,
            *FRAME_COLUMNS,
        }
        return publisher.chart_points(
            publisher_posts.select(
                *(name for name in publisher_posts.columns if name in input_columns)
            )
        )

    return union_all(
        run_concurrently(
            publishers[0].landing.spark,
            [partial(build_publisher_points, publisher) for publisher in publishers],
        )
    )


def _get_logged_indicators(publisher: Publisher, outputs: OutputStore) -> DataFrame:
    """Return the indicators that are already logged and must not be published again."""
    log = outputs.started_log(publisher.landing)
    day = publisher.run_day
    log_entries = (
        log.read_month(day)
        if publisher.once_a_month
        else log.open_days([day], skip_unreadable=True)
    )
    return materialize_as_parquet(log_entries.select("indicator").distinct())


def _load_progress(
    outputs: OutputStore, day: date, logged: Future[DataFrame]
) -> _RunProgress:
    """Compare the day's stored reports with the log, once for all publishers."""
    logged_indicators = logged.result()
    stored_reports = outputs.reports.read([day])
    if not stored_reports.inputFiles():
        return _RunProgress(logged_indicators, None)
    unlogged_indicators = stored_reports.select("indicator").join(
        logged_indicators, "indicator", "left_anti"
    )
    return _RunProgress(
        logged_indicators, None if unlogged_indicators.isEmpty() else stored_reports
    )


def _build_drafts(
    publisher: Publisher, outputs: OutputStore, progress: Future[_RunProgress] | None
) -> DataFrame:
    """Build the post and ``hold`` for every scheduled indicator, keeping frame data only for posts without a hold.

    Given ``progress`` from earlier runs, data is loaded only for due indicators that are not logged, and pending
    posts are reused from the stored reports. Downstream steps do not read the input again.
    """
    publisher.load_state(outputs)
    scheduled = publisher.scheduled()
    reused_posts = None
    if progress is None:
        indicators = indicators_to_load = materialize_as_parquet(scheduled)
    else:
        prior_progress = progress.result()
        # Loading reads the pending indicators several times, so join them to the log before materializing.
        indicators = materialize_as_parquet(
            _with_is_wanted(publisher, scheduled, prior_progress.logged)
        )
        if prior_progress.reports is not None:
            reused_posts = _waiting_posts(
                publisher, prior_progress.reports, _filter_pending(indicators)
            )
        if reused_posts is not None:
            indicators = materialize_as_parquet(
                indicators.join(reused_posts, "indicator", "left_anti")
            )
        indicators_to_load = _filter_pending(indicators)
    posts = publisher.posts(
        indicators.join(
            publisher.loaded(indicators_to_load), list(publisher.keys), "left"
        )
    )
    columns = dict.fromkeys(
        [
            *publisher.outcome_columns,
            *publisher.chart_columns,
            *POST_COLUMNS,
            *FRAME_COLUMNS,
        ]
    )
    entry_id_fallback = (
        [] if "entry_id" in columns else [expr("bigint(NULL) AS entry_id")]
    )
    drafts = posts.select(*columns, *entry_id_fallback, publisher.hold().alias("hold"))
    _logger.info("Drafting the posts of %s", publisher.name)
    content_columns = {
        name: when(isnull("hold"), col(name)) for name in ("body", *FRAME_COLUMNS)
    }
    drafts = drafts.withColumns(content_columns)
    if reused_posts is not None:
        drafts = union_all([drafts, reused_posts]).select(drafts.columns)
    # Sorting lets a scan for one chart type skip the Parquet pages of the others.
    return materialize_as_parquet(
        drafts.sortWithinPartitions(*publisher.chart_columns)
        if publisher.chart_columns
        else drafts
    )


def _with_is_wanted(
    publisher: Publisher, scheduled: DataFrame, logged: DataFrame
) -> DataFrame:
    """Add ``is_wanted``, which is true for indicators that are due and not in ``logged``."""
    joined = scheduled.join(
        logged.withColumn("is_logged", lit(True)), "indicator", "left"
    )
    return joined.withColumn(
        "is_wanted", publisher.is_due() & isnull("is_logged")
    ).drop("is_logged")


def _filter_pending(indicators: DataFrame) -> DataFrame:
    return indicators.filter("is_wanted").drop("is_wanted")


def _waiting_posts(
    publisher: Publisher, stored_reports: DataFrame, wanted: DataFrame
) -> DataFrame | None:
    """Join the ``wanted`` indicators to their stored reports, returning None if there are no matches.

    Their chart points were written before the reports, so no frame data is needed. Reports have no entry ID, so
    indicators that map to multiple entries are excluded.
    """
    reports = stored_reports.filter(col("publisher") == publisher.name).select(
        *POST_COLUMNS
    )
    entry_struct = struct(
        *(name for name in wanted.columns if name not in POST_COLUMNS)
    )
    entries = wanted.select("indicator", entry_struct.alias("entry"))
    entry_counts = entries.groupBy("indicator").agg(
        count("*").alias("entries"), F.first("entry").alias("entry")
    )
    pending_posts = materialize_as_parquet(
        reports.join(entry_counts.filter("entries = 1"), "indicator").select(
            *POST_COLUMNS, "entry.*"
        )
    )
    return None if pending_posts.isEmpty() else pending_posts


def _union_drafts(posts: Mapping[str, DataFrame]) -> DataFrame:
    """Union all publishers' drafts without the frame columns, which remain in the materialized drafts."""
    indexed_posts = enumerate(posts.items())
    pruned_drafts = {
        name: df.drop(*FRAME_COLUMNS).withColumn("turn", lit(position))
        for position, (name, df) in indexed_posts
    }
    return union_labelled(pruned_drafts, "publisher")


def _publish(
    publishers: Sequence[Publisher],
    posts: Mapping[str, DataFrame],
    resolved_posts: DataFrame,
    outputs: OutputStore,
    stored_reports: DataFrame | None,
) -> dict[str, DataFrame]:
    """Write chart points, reports and publisher state, and return each publisher's outcomes.

    Chart points are written before reports, so both can be skipped if every published post is in ``stored_reports``.
    """
    outcomes = {
        publisher.name: resolved_posts.filter(
            col("publisher") == publisher.name
        ).select(*publisher.outcome_columns, "status", "body")
        for publisher in publishers
    }
    published = resolved_posts.filter(col("status") == PUBLISHED)
    day = publishers[0].run_day
    new_posts = (
        published
        if stored_reports is None
        else published.join(
            stored_reports.select("indicator"), "indicator", "left_anti"
        )
    )
    if not new_posts.isEmpty():
        _logger.info("Storing the chart points and reports of %s", day)
        points = chart_points(publishers, posts)
        join_key = struct(*CHART_KEY, "entry_id").alias("claim")
        outputs.chart_points.append_day(
            day,
            points.select("*", join_key).join(
                published.select(join_key), "claim", "semi"
            ),
        )
        outputs.reports.append_day(day, published)
    for publisher in publishers:
        publisher.save_state(outputs, outcomes[publisher.name])
    return outcomes


def _deliver_and_log(
    outputs: OutputStore, day: date, deliver: DeliveryCallback | None
) -> None:
    reports = outputs.reports.read([day])
    delivered = deliver(outputs.log.not_logged(day, reports)) if deliver else None
    if delivered is not None:
        # Evaluating this DataFrame may send the posts as a side effect, so it must be evaluated only once.
        reports = filter_by_keys(
            reports, materialize_as_parquet(delivered), ["indicator"]
        )
    _logger.info("Logging the publications of %s", day)
    outputs.log.record(day, reports)
