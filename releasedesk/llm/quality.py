"""Classify document quality by perplexity under a model of trusted text, with a threshold per language."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    pmod,
    struct,
    try_divide,
    when,
)

from releasedesk.llm import kneser_ney
from releasedesk.llm.documents import (
    WHITE_SPACE,
    broadcast_if_small,
    row_key,
    sanitized_text,
)
from releasedesk.operators.skew import join_groups
from releasedesk.storage.scratch import materialize_as_parquet, scratch_scope

# Quantiles come from an exact histogram of log perplexities with this many bins per nat (under 100,000 in total).
_BINS_PER_NAT = 500


@dataclass(frozen=True)
class QualityRule:
    """Parameters for each language's threshold: ``margin`` times the ``quantile`` of held-out trusted perplexities.

    The quantile is taken over trusted text rather than the corpus, so junk and large groups of duplicates do not
    shift it. The margin retains clean documents above that quantile. One in ``held_out_of`` trusted texts is held
    out to calibrate the threshold, because a model underestimates perplexity on its own training data.

    A document may exceed the threshold by a total of ``allowance`` nats, the cost of one long number or
    foreign name. Otherwise a single such word could get a short text rejected.
    """

    order: int = 5
    quantile: float = 0.9
    margin: float = 1.5
    allowance: float = 40.0
    held_out_of: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.quantile <= 1 or self.held_out_of < 2:
            raise ValueError(
                "quantile must be above 0 and at most 1, and held_out_of at least 2"
            )


def trusted_ids(labels: DataFrame) -> DataFrame:
    """Return the ``doc_id`` of each document that is labelled as good and not labelled as toxic."""
    return labels.filter((col("quality") == 1) & ~col("toxic").eqNullSafe(1)).select(
        "doc_id"
    )


def classify_quality(
    docs: DataFrame, trusted: DataFrame, rule: QualityRule = QualityRule()
) -> DataFrame:
    """Train on the documents whose ``doc_id`` is in ``trusted``, then classify all documents.

    Returns one row per input row: ``row_key``, ``doc_id``, ``language``, ``n_symbols``, ``perplexity``, its
    ``percentile`` within the language (0 to 1, higher is worse), ``perplexity_limit`` and ``kept``.

    A language with at least two distinct non-blank trusted texts gets its own model and threshold. Others fall back
    to those of all trusted texts pooled, so even clean text is rejected if it resembles none of the trusted texts.

    Null and blank texts are rejected. Other texts are kept if they are within the threshold plus allowance, or if the
    whole corpus has fewer than two such trusted texts, in which case the threshold is null. Identical texts in one
    language and duplicate rows get the same result. Null ids are never trusted.
    """
    with scratch_scope(docs.sparkSession) as persist_result:
        trusted_doc_ids = materialize_as_parquet(
            trusted.select(col("doc_id").cast("long")).dropna().distinct()
        )
        is_non_blank = sanitized_text().rlike(f"[^{WHITE_SPACE}]").alias("filled")
        keyed_docs = docs.select(
            col("doc_id").cast("long"), row_key(docs), "lang", is_non_blank
        )
        examples = materialize_as_parquet(
            keyed_docs.join(
                broadcast_if_small(trusted_doc_ids), "doc_id", "left_semi"
            ).distinct()
        )
        scores, held_out = _score_documents(docs, examples, rule)
        bins = materialize_as_parquet(
            _build_perplexity_histogram(scores, held_out, rule)
        )
        fallback_langs = (
            bins.filter("perplexity_limit IS NULL").select("language").distinct()
        )
        if not fallback_langs.isEmpty():
            fallback_langs = broadcast_if_small(materialize_as_parquet(fallback_langs))
            fallback_keys = (
                scores.join(fallback_langs, "language", "left_semi")
                .select("row_key", "language")
                .distinct()
            )
            pooled_scores, pooled_held_out = _score_documents(
                docs, examples, rule, pooled_for=fallback_keys
            )
            threshold = (
                _build_perplexity_histogram(pooled_held_out, pooled_held_out, rule)
                .agg(F.max("perplexity_limit"))
                .first()[0]
            )
            rescored = pooled_scores.drop("language").join(fallback_keys, "row_key")
            scores = materialize_as_parquet(
                scores.join(fallback_langs, "language", "left_anti").unionByName(
                    rescored
                )
            )
            bins = _build_perplexity_histogram(
                scores, held_out.join(fallback_langs, "language", "left_anti"), rule
            )
            bins = bins.withColumn(
                "perplexity_limit", coalesce("perplexity_limit", lit(threshold))
            )
        scores_with_thresholds = join_groups(
            scores, bins, ["language", "bin"], spread_by="row_key"
        )
        is_within_threshold = (
            f"n_symbols * ln(perplexity / perplexity_limit) <= {rule.allowance}"
        )
        return persist_result(
            scores_with_thresholds.selectExpr(
                "row_key",
                "row_key.doc_id",
                "language",
                "n_symbols",
                "perplexity",
                "percentile",
                "perplexity_limit",
                f"n_symbols > 1 AND nvl({is_within_threshold}, true) AS kept",
            )
        )


def _score_documents(
    docs: DataFrame,
    examples: DataFrame,
    rule: QualityRule,
    pooled_for: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return the perplexity scores with their histogram ``bin``, and the subset for the held-out ``examples``.

    If ``pooled_for`` is given, only its row keys and the held-out rows are scored, with one model for all languages.
    """
    is_pooled = pooled_for is not None
    splits = materialize_as_parquet(
        _assign_holdout_split(
            examples.select("row_key", "filled", kneser_ney.language(is_pooled)), rule
        )
    )
    held_out = splits.filter("held_out").select("row_key")

    def filter_docs(keys: DataFrame) -> DataFrame:
        keyed_docs = docs.select(row_key(docs), struct("*").alias("row"))
        return keyed_docs.join(broadcast_if_small(keys), "row_key", "left_semi").select(
            "row.*"
        )

    model = kneser_ney.train(
        filter_docs(splits.filter("NOT held_out")), rule.order, is_pooled
    )
    docs_to_score = (
        filter_docs(
            materialize_as_parquet(pooled_for.select("row_key").union(held_out))
        )
        if is_pooled
        else docs
    )
    scores = materialize_as_parquet(
        kneser_ney.compute_perplexities(docs_to_score, model)
    )
    scores = scores.withColumn(
        "bin", coalesce(ceil(log("perplexity") * _BINS_PER_NAT), lit(-1))
    )
    return scores, scores.filter("n_symbols > 1").join(
        broadcast_if_small(held_out), "row_key", "left_semi"
    )


def _assign_holdout_split(examples: DataFrame, rule: QualityRule) -> DataFrame:
    """Set ``held_out`` per ``row_key``. If a language's texts all hash to one split, reassign the lowest hash."""
    # The variant is a hash of the text, so duplicates within a source cannot leak across splits.
    sampled = examples.withColumn(
        "drawn", pmod("row_key.variant", lit(rule.held_out_of)) == 0
    )
    split, variant = (
        when(col("filled"), col(name)) for name in ("drawn", "row_key.variant")
    )
    needs_rebalance = (F.min(split) == F.max(split)) & (F.min(variant) < F.max(variant))
    language_stats = sampled.groupBy("language").agg(
        count("*").alias("members"),
        when(needs_rebalance, F.min(variant)).alias("changing"),
    )
    joined = join_groups(sampled, language_stats, ["language"], spread_by="row_key")
    return joined.selectExpr(
        "row_key", "drawn != (row_key.variant <=> changing) AS held_out"
    )


def _build_perplexity_histogram(
    scores: DataFrame, held_out: DataFrame, rule: QualityRule
) -> DataFrame:
    """Return the ``members`` count, ``percentile`` and language's ``perplexity_limit`` per ``language`` and ``bin``."""
    bins = (
        scores.selectExpr("language", "bin", "1 AS members", "0 AS held_out")
        .union(held_out.selectExpr("language", "bin", "0", "1"))
        .groupBy("language", "bin")
        .agg(F.sum("members").alias("members"), F.sum("held_out").alias("held_out"))
    )
    lang_window = Window.partitionBy("language")
    running_window = lang_window.orderBy("bin")
    is_scored = col("bin") >= 0
    held_out_cdf = try_divide(
        F.sum("held_out").over(running_window), F.sum("held_out").over(lang_window)
    )
    ranked = bins.withColumns(
        {
            "percentile": when(
                is_scored,
                F.sum("members").over(running_window)
                / F.sum("members").over(lang_window),
            ),
            "reaching_bin": when(
                is_scored & (held_out_cdf >= rule.quantile), col("bin")
            ),
        }
    )
    threshold = (
        exp(F.min("reaching_bin").over(lang_window) / _BINS_PER_NAT) * rule.margin
    )
    return ranked.select(
        "language", "bin", "members", "percentile", threshold.alias("perplexity_limit")
    )
