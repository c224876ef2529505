"""Tests for the named queries on sample tables and the pipeline on a corpus with injected defects."""

from __future__ import annotations

import html
import random
import re
import zlib
from pathlib import Path

import pandas as pd
import pytest

import corpus_pipeline
from dinemart.llm import duckdb_sql, queries
from dinemart.llm.__main__ import main
from dinemart.session import materialize_as_table
from tests.compare import assert_matches_sql, assert_rows_equal
from tests.llm.texts import (
    EDGE_CASE_DOCUMENTS,
    documents,
    insulting,
    junk,
    generate_text,
)
from tests.rows import make_df


def read_sample_table(sample_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(sample_dir, f"{name}.parquet"))


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.near_duplicates, duckdb_sql.NEAR_DUPLICATES),
        (queries.archived_pages, duckdb_sql.ARCHIVED_PAGES),
    ],
    ids=["near_duplicates", "archived_pages"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, sql):
    assert_matches_sql(
        query(spark, sample_dir), sample_dir, sql, ["documents", "pages"]
    )


@pytest.mark.parametrize(
    ("query", "label", "fold", "folds"),
    [
        (queries.quality_scores, "quality", 0, 5),
        (queries.toxicity_scores, "toxic", 2, 4),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, label, fold, folds):
    scores_pdf = query(spark, sample_dir).toPandas()
    assert sorted(scores_pdf.doc_id) == sorted(
        read_sample_table(sample_dir, "documents").doc_id
    )
    assert list(scores_pdf.held_out) == [
        zlib.crc32(str(doc_id).encode()) % folds == fold for doc_id in scores_pdf.doc_id
    ]
    assert (scores_pdf.predicted == (scores_pdf.score >= 0.3)).all()
    held_out_pdf = scores_pdf[scores_pdf.held_out].merge(
        read_sample_table(sample_dir, "labels")
    )
    assert (held_out_pdf.predicted == held_out_pdf[label]).mean() >= 0.95


def test_shard_sizes_are_balanced(spark, sample_dir):
    assignments_pdf = queries.balanced_shards(spark, sample_dir).toPandas()
    assert list(assignments_pdf) == [
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
    ]
    shard_sizes = assignments_pdf.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(8))
        and shard_sizes.max() - shard_sizes.min() <= 8
    )


def test_page_texts_extracts_full_article(spark, sample_dir):
    def extract_article_text(page_html: str) -> str:
        article_html = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", article_html)).split())

    expected = [
        (row.page_id, extract_article_text(row.html))
        for row in read_sample_table(sample_dir, "pages").itertuples()
    ]
    assert_rows_equal(
        queries.page_texts(spark, sample_dir).select("page_id", "text"), expected
    )


@pytest.mark.parametrize(
    "name", ["length_bucket_batches", "benchmark_overlaps", "document_likelihoods"]
)
def test_cli_writes_result_for_every_document(spark, sample_dir, tmp_path, name):
    main([name, "--data", sample_dir, "--output", str(tmp_path / "result")])
    assert set(pd.read_parquet(tmp_path / "result").doc_id) == set(
        read_sample_table(sample_dir, "documents").doc_id
    )


def test_every_hundredth_embedding_has_ten_neighbours(spark, sample_dir):
    query_ids = [
        vec_id
        for vec_id in read_sample_table(sample_dir, "embeddings").vec_id
        if vec_id % 100 == 0
    ]
    expected = [(vec_id, rank) for vec_id in query_ids for rank in range(1, 11)]
    assert_rows_equal(
        queries.nearest_embeddings(spark, sample_dir).select("query_id", "rank"),
        expected,
    )


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory) -> tuple[str, list[tuple]]:
    """Write a corpus with injected defects and return its directory and rows.

    Documents with IDs below 200 are clean. They are followed by 50 toxic documents, 50 low-quality
    documents, 20 exact or near duplicates and 5 documents contaminated with benchmark text.
    """
    rng = random.Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    benchmark_items, texts = [generate_text(rng, 3) for _ in range(5)], [
        generate_text(rng, rng.randint(8, 12)) for _ in range(200)
    ]
    texts += [generate(rng) for generate in (insulting, junk) for _ in range(50)]
    texts += [
        *texts[:10],
        *(f"{text} Ba de." for text in texts[:10]),
        *(f"{generate_text(rng)} {item}" for item in benchmark_items),
    ]
    labels = [
        (doc_id, int(doc_id < 250), int(200 <= doc_id < 250)) for doc_id in range(300)
    ]
    documents(enumerate(texts)).write.parquet(f"{corpus_dir}/documents.parquet")
    make_df(labels, "doc_id long, quality int, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    make_df(enumerate(benchmark_items), "item_id long, text string").write.parquet(
        f"{corpus_dir}/benchmark.parquet"
    )
    return str(corpus_dir), list(enumerate(texts))


def test_pipeline_packs_exactly_the_clean_documents(spark, planted):
    assert_rows_equal(
        corpus_pipeline.run(spark, planted[0]).select("doc_id"), zip(range(200))
    )


def test_each_filter_drops_its_defects_and_preserves_schema_with_edge_cases(
    spark, planted
):
    corpus_dir, rows = planted
    docs_df = documents([*rows, *EDGE_CASE_DOCUMENTS])
    expected_ids = set(range(325))
    *filters, (_, packing_stage) = corpus_pipeline.STAGES
    for (_, stage), defective_ids in zip(
        filters, [range(200, 250), range(250, 300), range(300, 320), range(320, 325)]
    ):
        filtered_df = materialize_as_table(stage(spark, docs_df, corpus_dir))
        assert filtered_df.dtypes == docs_df.dtypes
        docs_df = filtered_df
        expected_ids = expected_ids - set(defective_ids)
        assert_rows_equal(
            docs_df.where("doc_id < 325").select("doc_id"), zip(expected_ids)
        )
    assert (
        packing_stage(spark, docs_df, corpus_dir).where("piece = 0").count()
        == docs_df.count()
    )


def test_every_stage_handles_empty_input(spark, planted):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, documents([]), planted[0]).collect() == []
