"""Build posts and chart images, either for a run's publications or for all indicators."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    isnotnull,
    lit,
    min_by,
    struct,
    when,
)

from releasedesk.functions.frames import FRAME_COLUMNS
from releasedesk.functions.wording import lookup_option
from releasedesk.jobs import JobPool
from releasedesk.operators.union import union_labelled
from releasedesk.plans.charts.points import CHART_KEY
from releasedesk.plans.charts.svg import render_charts
from releasedesk.plans.daily_run import DAILY_PUBLISHERS
from releasedesk.plans.outputs import OutputStore
from releasedesk.plans.publishers.base import Publisher
from releasedesk.plans.publishers.crime import CrimePublisher
from releasedesk.plans.release_run import POST_COLUMNS, chart_points
from releasedesk.plans.reports.posts import SOURCE_NAMES
from releasedesk.sources.landing import Landing
from releasedesk.storage.folder import Folder
from releasedesk.storage.scratch import materialize_as_parquet
from releasedesk.storage.versioned import PartitionedTable

ALL_PUBLISHERS = (*DAILY_PUBLISHERS, CrimePublisher)


def build_all_posts(
    landing: Landing, run_day: date, with_images: bool = False
) -> DataFrame:
    """Build a post for every indicator that has data, ignoring the schedule, freshness and publication log."""
    publishers = [publisher_cls(landing, run_day) for publisher_cls in ALL_PUBLISHERS]
    with JobPool(landing.spark, threads=len(publishers)) as pool:
        futures = {
            publisher.name: pool.submit(
                _get_first_post_per_indicator, publisher, with_images
            )
            for publisher in publishers
        }
    posts_by_publisher = {name: future.result() for name, future in futures.items()}
    posts_df = union_labelled(posts_by_publisher, "publisher").select(
        "publisher", *POST_COLUMNS
    )
    return (
        with_chart_images(posts_df, chart_points(publishers, posts_by_publisher))
        if with_images
        else posts_df
    )


def with_chart_images(posts_df: DataFrame, points_df: DataFrame) -> DataFrame:
    """Add a chart image to each post, labelled with its title, subtitle and source."""
    source = concat(lit("Fonte: "), lookup_option(col("publisher"), SOURCE_NAMES))
    captioned_df = posts_df.withColumn("caption", concat_ws(" · ", "subtitle", source))
    return render_charts(points_df, captioned_df, CHART_KEY).drop("caption")


def outbox(outputs: OutputStore, day: date) -> DataFrame:
    """Return the day's reports with images. Missing images are first rendered from stored chart points and saved."""
    reports_df = outputs.reports.read([day])
    unrendered_df = reports_df.join(
        outputs.images.read([day]), "indicator", "left_anti"
    )
    outputs.images.append_day(
        day, with_chart_images(unrendered_df, outputs.chart_points.read([day]))
    )
    return reports_df.join(outputs.images.read([day]), ["log_day", *CHART_KEY])


def gallery_table(folder: Folder) -> PartitionedTable:
    schema = "publisher STRING, indicator STRING, last_date DATE, body STRING, media_type STRING, image BINARY"
    return PartitionedTable(folder, schema, part_by="publisher")


def _get_first_post_per_indicator(publisher: Publisher, with_frame: bool) -> DataFrame:
    """Deduplicate by indicator as a run does, keeping the first post in key order that has a body."""
    posts_df = publisher.posts(publisher.frames(publisher.indicators()))
    output_columns = (
        [*POST_COLUMNS, *publisher.chart_columns, *FRAME_COLUMNS]
        if with_frame
        else POST_COLUMNS
    )
    first_post = min_by(
        struct(*output_columns), when(isnotnull("body"), struct(*publisher.keys))
    ).alias("post")
    return materialize_as_parquet(
        posts_df.groupBy("indicator")
        .agg(first_post)
        .filter("post IS NOT NULL")
        .select("post.*")
    )
