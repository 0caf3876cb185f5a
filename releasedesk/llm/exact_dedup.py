"""Exact deduplication by deterministic block naming, using only Spark built-in functions.

Implements the algorithm of Karp, Miller and Rosenberg (STOC 1972). Texts are split into fixed-size blocks, and
sorting assigns each distinct block an integer ID (its "name"). Adjacent names are repeatedly paired and renamed
until each text has a single name. Hashes are used only for partitioning; equality is determined by comparing
the values themselves, so two texts get the same identity if and only if they are equal.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    dense_rank,
    expr,
    length,
    lit,
    pmod,
    replace,
    struct,
    when,
    xxhash64,
)

from releasedesk.llm.documents import (
    WHITE_SPACE,
    row_key_sort_fields,
    row_key,
    sanitized_text,
)
from releasedesk.operators.skew import (
    find_skewed_keys,
    balanced_rows_per_salt,
    join_groups,
)
from releasedesk.storage.scratch import materialize_as_parquet, scratch_scope

# Number of independent sort runs. Fixed so that block names do not depend on cluster size.
_SORT_RUNS = 2**20
# Number of levels an identity can encode. A 2 GB text split into one-byte blocks needs 32 levels.
_LEVELS = 64
# Fraction of texts sampled to detect skewed values. Affects load balancing only, not results.
_SAMPLE_FRACTION = 0.04


def find_exact_duplicates(
    docs: DataFrame, block_bytes: int = 4096, ignored_chars: str = WHITE_SPACE
) -> DataFrame:
    """Group documents whose texts are equal after removing ``ignored_chars``.

    Returns one row per input row: ``row_key``, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the
    ``text_sha256`` of the normalised text. Each group keeps the row with the most code points in its original
    text, breaking ties by smallest ID (nulls last). Null, empty and blank texts form one group. Duplicate rows
    all count towards the group size, and at most one of them is kept.
    """
    normalised = reduce(
        lambda text, char: replace(text, lit(char)), ignored_chars, sanitized_text()
    )
    texts = docs.select(
        row_key(docs),
        length(sanitized_text()).alias("n_chars"),
        normalised.cast("binary").alias("body"),
    )
    with scratch_scope(docs.sparkSession) as persist_result:
        identities = materialize_as_parquet(
            _compute_text_identities(texts, block_bytes)
        )
        sort_key = struct((-col("n_chars")).alias("shortness"), *row_key_sort_fields())
        groups = identities.groupBy("identity").agg(
            count("*").alias("members"),
            F.sum("repeats").alias("group_size"),
            F.min(sort_key)["row_key"].alias("keeper"),
        )
        joined = join_groups(identities, groups, ["identity"], spread_by="row_key")
        return persist_result(
            joined.selectExpr(
                "*", "explode(sequence(1, repeats)) AS repeat"
            ).selectExpr(
                "row_key",
                "row_key.doc_id",
                "keeper.doc_id AS keep_id",
                "group_size",
                "row_key = keeper AND repeat = 1 AS kept",
                "text_sha256",
            )
        )


def _compute_text_identities(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Return one row per ``row_key`` with its ``identity``, ``repeats``, ``n_chars`` and ``text_sha256``."""
    is_sampled = pmod(xxhash64("row_key"), lit(10_000)) < 10_000 * _SAMPLE_FRACTION
    levels = [
        _named(
            _split_into_blocks(texts, block_bytes),
            _split_into_blocks(texts.filter(is_sampled), block_bytes),
        )
    ]
    first_blocks = levels[0].filter("place = 0")
    max_width = first_blocks.agg(F.max("width")).first()[0] or 1
    for _ in range((max_width - 1).bit_length()):
        pending = levels[-1].filter("width > 1")
        levels.append(
            _named(
                _pair_adjacent_names(pending),
                _pair_adjacent_names(pending.filter(is_sampled)),
            )
        )
    level_identities = (
        names.filter("width = 1").select(
            "row_key", (col("name") * _LEVELS + level).alias("identity")
        )
        for level, names in enumerate(levels)
    )
    metadata = first_blocks.select("row_key", "n_chars", "text_sha256")
    return (
        metadata.unionByName(
            reduce(DataFrame.union, level_identities), allowMissingColumns=True
        )
        .groupBy("row_key")
        .agg(
            count("n_chars").alias("repeats"),
            *(
                F.max(col_name).alias(col_name)
                for col_name in ("identity", "n_chars", "text_sha256")
            ),
        )
    )


def _split_into_blocks(texts: DataFrame, block_bytes: int) -> DataFrame:
    """Split each text into ``width`` blocks (at least one). The first also carries the text's length and digest."""
    exploded = texts.selectExpr(
        "*", f"int(greatest(ceil(length(body) / {block_bytes}), 1)) AS width"
    ).selectExpr("*", "explode(sequence(0, width - 1)) AS place")
    return exploded.selectExpr(
        "row_key",
        "place",
        "width",
        f"substring(body, place * {block_bytes} + 1, {block_bytes}) AS value",
        "if(place = 0, n_chars, NULL) AS n_chars",
        "if(place = 0, sha2(body, 256), NULL) AS text_sha256",
    )


def _pair_adjacent_names(names: DataFrame) -> DataFrame:
    """Combine adjacent names into one value. An unpaired last name is padded with 0, which is never a valid name."""
    is_left = expr("mod(place, 2) = 0")
    return names.groupBy(
        "row_key",
        expr("int(place DIV 2) AS place"),
        expr("int((width + 1) DIV 2) AS width"),
    ).agg(
        struct(
            _max_name_where(is_left).alias("left"),
            _max_name_where(~is_left).alias("right"),
        ).alias("value")
    )


def _max_name_where(condition: Column) -> Column:
    return F.max(when(condition, col("name")).otherwise(0))


def _named(rows: DataFrame, census: DataFrame) -> DataFrame:
    """Replace ``value`` with a positive integer ``name`` encoding its sort run and its dense rank within that run.

    Values that are skewed in the ``census`` sample are salted across several runs so that no single task gets all
    their rows. Each is ranked in every run it lands in, and the resulting names are mapped to the lowest one.
    """
    digest = xxhash64("value").alias("digest")
    counts = materialize_as_parquet(
        census.groupBy(digest).agg((count("*") / _SAMPLE_FRACTION).alias("rows"))
    )
    total_rows, max_key_rows = counts.selectExpr(
        "nvl(sum(rows), 0)", "nvl(max(rows), 0)"
    ).first()
    rows_per_salt = balanced_rows_per_salt(rows.sparkSession, int(total_rows))
    passthrough_cols = [col_name for col_name in rows.columns if col_name != "value"]
    if max_key_rows <= rows_per_salt:
        return materialize_as_parquet(
            _ranked(rows, digest).select(*passthrough_cols, "name")
        )

    with_salt_counts = rows.select("*", digest).join(
        find_skewed_keys(counts, ["digest"], rows_per_salt, "sum(rows)"),
        "digest",
        "left",
    )
    salt = pmod(xxhash64("row_key", "place"), col("lanes"))
    skewed_value = when(col("lanes") > 1, col("value")).alias("frequent")
    ranked = materialize_as_parquet(
        _ranked(with_salt_counts, xxhash64("digest", salt)).select(
            *passthrough_cols, "name", skewed_value
        )
    )
    name_mapping = materialize_as_parquet(
        ranked.filter("frequent IS NOT NULL")
        .select("frequent", "name")
        .distinct()
        .selectExpr("name", "min(name) OVER (PARTITION BY frequent) AS lowest")
    )
    # Safe to broadcast: the mapping has one row per salt, and at most four salts per shuffle partition in total.
    return ranked.join(broadcast(name_mapping), "name", "left").selectExpr(
        *passthrough_cols, "nvl(lowest, name) AS name"
    )


def _ranked(rows: DataFrame, route: Column) -> DataFrame:
    with_run = rows.withColumn("run", pmod(route, lit(_SORT_RUNS)))
    rank = dense_rank().over(Window.partitionBy("run").orderBy("value")).cast("long")
    return with_run.withColumn("name", rank * _SORT_RUNS + col("run"))
