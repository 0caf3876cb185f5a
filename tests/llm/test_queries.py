"""The queries and the pipeline over the generated tables, and over tables that are odd or empty."""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

import corpus_pipeline
from releasedesk.llm import queries, statements
from releasedesk.llm.stages import SEQUENCE_LENGTHS
from releasedesk.storage import scratch
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    find_connected_components,
    documents,
    split_words,
)
from tests.llm.test_mixing import assert_mix_meets_targets
from tests.llm.test_near_dedup import get_shingles
from tests.llm.test_packing import assert_valid_packing
from tests.llm.test_personal_data import find_reference_spans
from tests.llm.test_sharding import get_shard_loads
from tests.support import assert_same_rows, read_data_files, collect_sorted_rows

ALL_QUERIES = [
    queries.minimax_shards,
    queries.edit_distance_groups,
    queries.personal_data_spans,
    queries.perplexity_quality,
    queries.packed_sequences,
    queries.archived_pages,
    queries.near_duplicate_groups,
    queries.source_mix,
    queries.page_main_texts,
    queries.exact_duplicate_groups,
]


@pytest.fixture(scope="module")
def tables(data_root: Path) -> str:
    return str(data_root / "sf0.01")


def read_parquet_rows(path: str | Path) -> list[tuple]:
    return [tuple(row.values()) for row in pq.read_table(path).to_pylist()]


def write_tables(spark, output_dir: Path, rows: list[tuple]) -> str:
    documents(spark, rows).write.parquet(f"{output_dir}/documents.parquet")
    labels = [(row[0], 1, 0) for row in rows]
    spark.createDataFrame(
        labels, "doc_id BIGINT, quality INT, toxic INT"
    ).write.parquet(f"{output_dir}/labels.parquet")
    spark.createDataFrame([], "page_id BIGINT, url STRING, html STRING").write.parquet(
        f"{output_dir}/pages.parquet"
    )
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_tables(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), [])


@pytest.mark.parametrize("query", ALL_QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_tables, query):
    assert query(spark, empty_tables).collect() == []


@pytest.mark.parametrize(
    "query, statement",
    [
        pytest.param(
            queries.exact_duplicate_groups,
            statements.EXACT_DUPLICATE_GROUPS_SQL,
            id="exact",
        ),
        pytest.param(
            queries.near_duplicate_groups,
            statements.NEAR_DUPLICATE_GROUPS_SQL,
            id="near",
        ),
        pytest.param(
            queries.archived_pages, statements.ARCHIVED_PAGES_SQL, id="archive"
        ),
    ],
)
def test_query_matches_reference_sql(spark, tables, query, statement):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{tables}/{table}.parquet'"
            )
        expected = connection.sql(statement)
        result_df = query(spark, tables)
        assert result_df.columns == expected.columns
        assert_same_rows(map(tuple, result_df.collect()), expected.fetchall())


@pytest.mark.parametrize("query", [queries.source_mix, queries.exact_duplicate_groups])
def test_mixing_and_exact_deduplication_stay_in_the_jvm(
    spark, tables, query, monkeypatch
):
    plans, original_stored = [], scratch._stored

    def capture_plan(df: DataFrame, output_dir) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_stored(df, output_dir)

    monkeypatch.setattr(scratch, "_stored", capture_plan)
    query(spark, tables)
    assert plans and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_sharding_uses_all_shards_and_colocates_identical_texts(spark, tables):
    rows = queries.minimax_shards(spark, tables).collect()
    assert sorted(get_shard_loads(rows)) == list(range(40))
    assert len({(row.text_crc32, row.shard) for row in rows}) == len(
        {row.text_crc32 for row in rows}
    )


def test_personal_data_digests_match_reference_spans(spark, tables):
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data_spans(spark, tables).collect()
    }
    for doc_id, text, *_ in read_parquet_rows(f"{tables}/documents.parquet"):
        row, spans = rows_by_id[doc_id], [
            f"{kind}:{start}:{end}" for start, end, kind in find_reference_spans(text)
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert set(spans) <= set(row.spans.split(","))


def test_quality_classifier_is_accurate_on_held_out_labels(spark, tables, tmp_path):
    (tmp_path / "documents.parquet").symlink_to(f"{tables}/documents.parquet")
    labels = pq.read_table(f"{tables}/labels.parquet")
    pq.write_table(labels[: len(labels) // 2], tmp_path / "labels.parquet")
    predictions = dict(
        collect_sorted_rows(
            queries.perplexity_quality(spark, str(tmp_path)), "doc_id", "kept"
        )
    )
    confusion_matrix = Counter(
        (row["quality"], predictions[row["doc_id"]])
        for row in labels[len(labels) // 2 :].to_pylist()
    )
    assert (
        confusion_matrix[1, True] >= 30 * confusion_matrix[1, False]
        and confusion_matrix[0, False] >= 9 * confusion_matrix[0, True]
    )


def test_source_mix_meets_targets(spark, tables):
    assert_mix_meets_targets(
        queries.source_mix(spark, tables).collect(),
        read_parquet_rows(f"{tables}/documents.parquet"),
    )


def test_main_text_matches_article_element_blocks(spark, tables):
    def extract_article_text(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
        )
        texts = (
            " ".join(html.unescape(re.sub(r"<\w+>", "", block)).split())
            for block in blocks
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        (page_id, extract_article_text(page))
        for page_id, _, page in read_parquet_rows(f"{tables}/pages.parquet")
    ]
    assert collect_sorted_rows(
        queries.page_main_texts(spark, tables), "page_id", "text"
    ) == sorted(expected)


def test_stages_process_full_upstream_output_and_rerun_reuses_it(
    spark, tables, tmp_path
):
    pieces = corpus_pipeline.run(spark, tables, str(tmp_path)).collect()
    input_rows = read_parquet_rows(f"{tables}/documents.parquet")
    filtered, exact_deduped, near_deduped, mixed = (
        sorted(read_parquet_rows(tmp_path / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    )
    assert set(input_rows) > set(filtered) > set(exact_deduped) > set(
        near_deduped
    ) >= set(mixed) and len(mixed) > len(near_deduped)
    assert sorted("".join(split_words(row[1])) for row in exact_deduped) == sorted(
        {"".join(split_words(row[1])) for row in filtered}
    )
    shingles = [get_shingles(row[1], 5) for row in exact_deduped]
    labels = find_connected_components(
        len(shingles),
        lambda a, b: 9 * len(shingles[a] & shingles[b])
        >= 4 * (len(shingles[a]) + len(shingles[b])),
    )
    assert near_deduped == [exact_deduped[label] for label in sorted(set(labels))]
    assert_valid_packing(
        pieces,
        Counter((row[0], len(split_words(row[1]))) for row in mixed),
        SEQUENCE_LENGTHS,
    )

    files_before_rerun = read_data_files(str(tmp_path))
    assert corpus_pipeline.run(spark, tables, str(tmp_path)).count() == len(pieces)
    assert read_data_files(str(tmp_path)) == files_before_rerun


def test_pipeline_handles_edge_case_rows(spark, tmp_path):
    input_dir = write_tables(spark, tmp_path / "tables", EDGE_CASE_ROWS)
    corpus_pipeline.run(spark, input_dir, str(tmp_path))
    exact_deduped = read_parquet_rows(tmp_path / "exact_dedup")
    assert len({row[1] for row in exact_deduped}) == len(exact_deduped) > 3 and {
        None,
        1,
    } <= {row[0] for row in exact_deduped}
    assert (
        pq.read_table(tmp_path / "mixing").column_names == documents(spark, []).columns
    )


def test_pipeline_handles_empty_tables(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).collect() == []
