"""Mix sources to target weights with pivotal sampling (dependent rounding), using only Spark built-in functions.

Each source gets a target word count, and each of its documents has a sampling rate of ``target / source size``
copies. The integer part is always taken. The fractional parts are rounded by the pivotal method of Deville and
Tillé (Biometrika 1998): two documents transfer their residual word quotas in a random direction until one
of them has a full copy or nothing, and the other advances to the next pairing. Pairing happens in small groups,
and each group's undecided document advances to the next level of a tree reduction. This preserves every
document's expected number of copies, and each source misses its target by less than the size of one document.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    lit,
    pmod,
    sort_array,
    struct,
    when,
)

from releasedesk.llm.documents import row_key, sanitized_text, word_count
from releasedesk.llm.ordering import with_running_totals
from releasedesk.operators.skew import join_groups
from releasedesk.storage.scratch import materialize_as_parquet, scratch_scope

# Adds an integer ``weight`` column to a DataFrame with one row per ``source`` and its ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]

# Reduces a group's candidates (``entrants``) to the undecided index (``holder``), its residual words (``owed``) and
# the indices selected for an extra copy (``winners``). Each step transfers words to a ``gainer``, chosen with the
# probability that preserves both expectations, until the gainer has a full copy or the other residual is zero.
_PIVOTAL_SAMPLING_SQL = """aggregate(
    slice(sequence(0, size(entrants)), 2, size(entrants) - 1),
    named_struct('holder', 0, 'owed', entrants[0].owed, 'winners', CAST(array() AS ARRAY<INT>)),
    (state, rival) -> transform(
        array(if(
            entrants[rival].luck * least(entrants[state.holder].size - state.owed, entrants[rival].owed)
                < (1 - entrants[rival].luck) * least(entrants[rival].size - entrants[rival].owed, state.owed),
            state.holder,
            rival)),
        gainer -> if(
            state.owed + entrants[rival].owed >= entrants[gainer].size,
            named_struct(
                'holder', state.holder + rival - gainer,
                'owed', state.owed + entrants[rival].owed - entrants[gainer].size,
                'winners', concat(state.winners, array(gainer))),
            named_struct('holder', gainer, 'owed', state.owed + entrants[rival].owed, 'winners', state.winners))
    )[0])"""


def cycled_weights(cycle: Sequence[int]) -> Weighting:
    """Assign weights from ``cycle`` round-robin to sources sorted by name (code point order, nulls last)."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_running_totals(sources, [asc_nulls_last("source")], place=lit(1))
        return ranked.withColumn(
            "weight", lit(list(cycle))[pmod("place", lit(len(cycle)))]
        ).drop("place")

    return assign_weights


def named_weights(weights: dict[str | None, int], others: int = 0) -> Weighting:
    """Assign weights by source name, defaulting to ``others`` for unlisted sources."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        matches = (
            when(col("source").eqNullSafe(name), weight)
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*matches, lit(others)))

    return assign_weights


def mix_sources(
    docs: DataFrame,
    weighting: Weighting,
    volume: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
    fan_in: int = 128,
) -> DataFrame:
    """Compute the number of ``copies`` of each row for a mix of ``volume`` times the corpus word count.

    Words are allocated to sources by weight. Each target is capped at ``max_epochs`` times the source's size, and
    the excess is redistributed by weight. Returns one row per input row: ``row_key``, ``doc_id``, ``source``,
    ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken`` (the number of words sampled).

    The result depends only on the rows and parameters, not on row order or partitioning. Texts without words add
    nothing to the totals; they and sources with weight 0 get no copies. A null source is treated like any other,
    and duplicate rows are sampled as separate documents.
    """
    if fan_in < 2 or volume < 0 or max_epochs < 0:
        raise ValueError(
            "fan_in must be at least 2, and volume and max_epochs cannot be negative"
        )
    # Wrap the source in a struct to make the join key null-safe.
    source_key = struct(col("source").cast("string").alias("source")).alias("origin")
    with scratch_scope(docs.sparkSession) as keep_result:
        items = materialize_as_parquet(
            docs.select(
                row_key(docs), source_key, word_count(sanitized_text()).alias("size")
            )
            .groupBy("row_key", "origin", "size")
            .count()
            .selectExpr("*", "explode(sequence(1, count)) AS repeat")
            .selectExpr("struct(row_key, repeat) AS item", "origin", "size")
        )
        sources = items.groupBy("origin.source").agg(
            count("*").alias("members"), F.sum("size").alias("source_size")
        )
        weighted = materialize_as_parquet(weighting(materialize_as_parquet(sources)))
        targets = _with_source_targets(weighted, volume, max_epochs).select(
            source_key, "members", "source_size", "target"
        )
        rate = when(
            col("size") > 0, least(col("target") / col("source_size"), lit(max_epochs))
        )
        item_rates = join_groups(items, targets, ["origin"], spread_by="item")
        item_rates = materialize_as_parquet(
            item_rates.withColumn("rate", rate.otherwise(0.0))
        )
        max_source_rows = weighted.agg(F.max("members")).first()[0] or 0
        extra_copies = _sample_fractional_copies(
            item_rates, max_source_rows, seed, fan_in
        ).withColumn("extra", lit(1))
        return keep_result(
            item_rates.join(extra_copies, "item", "left").selectExpr(
                "item.row_key",
                "item.row_key.doc_id",
                "origin.source",
                "size",
                "source_size",
                "target",
                "floor(rate) + nvl(extra, 0) AS copies",
                "size * copies AS taken",
            )
        )


def _with_source_targets(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a common scale factor, up to its cap.

    Sources reach their caps in order of size per weight. Capping all preceding sources and allocating the
    remainder by weight gives a lower bound on the scale factor, which is exact at the first uncapped source.
    """
    total_words, total_weight = sources.selectExpr(
        "nvl(sum(source_size), 0)", "nvl(sum(greatest(weight, 0)), 0)"
    ).first()
    order_by = [col("source_size") / col("weight"), "source"]
    ranked = with_running_totals(
        sources.filter("weight > 0"),
        order_by,
        capped=col("source_size"),
        used=col("weight"),
    )
    scale = ranked.agg(
        F.max(
            (volume * total_words - max_epochs * col("capped"))
            / (total_weight - col("used"))
        )
    ).first()[0]
    uncapped_target = greatest("weight", lit(0)) * float(scale or 0)
    return sources.withColumn(
        "target", least(col("source_size") * float(max_epochs), uncapped_target)
    )


def _sample_fractional_copies(
    item_rates: DataFrame, max_source_rows: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the items whose fractional copy is rounded up.

    At each level, a source's candidates are hashed into groups of about ``fan_in``, regardless of source size.
    """
    candidates = item_rates.filter("rate > floor(rate)").selectExpr(
        "origin",
        "members AS groups",
        "item",
        "size",
        "size * (rate - floor(rate)) AS owed",
    )
    selected_by_level, level = [], 0
    while fan_in**level < max_source_rows:
        level += 1
        candidate = expr(
            f"struct(item, size, owed, {_uniform_draw_sql(seed, level)} AS luck)"
        )
        sampled_groups = (
            candidates.withColumn("groups", ceil(col("groups") / fan_in))
            .groupBy(
                "origin",
                "groups",
                expr(f"pmod(xxhash64('group', {seed}, {level}, item), groups)"),
            )
            .agg(sort_array(collect_list(candidate)).alias("entrants"))
            .selectExpr(
                "origin",
                "groups",
                "entrants",
                f"inline(array({_PIVOTAL_SAMPLING_SQL}))",
            )
        )
        group_results = materialize_as_parquet(
            sampled_groups.selectExpr(
                "origin",
                "groups",
                "entrants[holder].item AS item",
                "entrants[holder].size AS size",
                "owed",
                "transform(winners, place -> entrants[place].item) AS winners",
            )
        )
        selected_by_level.append(group_results.selectExpr("explode(winners) AS item"))
        candidates = group_results.drop("winners")
    selected_in_final_draw = candidates.filter(
        f"{_uniform_draw_sql(seed, 0)} * size < owed"
    ).select("item")
    return reduce(DataFrame.union, selected_by_level, selected_in_final_draw)


def _uniform_draw_sql(seed: int, level: int) -> str:
    """Return SQL for a per-item uniform draw from [0, 1) that is deterministic across task retries."""
    return f"shiftrightunsigned(xxhash64('luck', {seed}, {level}, item), 11) / {2**53}D"
