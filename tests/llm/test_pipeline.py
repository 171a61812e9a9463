"""End-to-end tests for the pipeline and its queries. All insults and secrets are synthetic."""

import html
import math
import re

import numpy as np
import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from stowline.llm import queries
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.llm.test_tokens_and_packing import encoders
from tests.llm.test_toxicity import INSULTS, generate_toxic_text
from tests.support import make_df, collect_sorted_rows, read_table_rows


def write_data_dir(spark, data_dir, rows, labels, benchmark_items):
    docs_df = make_documents_df(spark, rows).withColumn(
        "n_chars", length("text").cast("long")
    )
    docs_df.write.parquet(str(data_dir / "documents.parquet"))
    make_df(spark, "doc_id long, toxic int", labels).write.parquet(
        str(data_dir / "labels.parquet")
    )
    benchmark_df = make_df(spark, "item_id long, text string", benchmark_items)
    benchmark_df.write.parquet(str(data_dir / "benchmark.parquet"))
    return str(data_dir)


def test_pipeline_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    clean = {n: generate_text(n, 80) for n in range(200, 300)}
    toxic = {n: generate_toxic_text(n, *INSULTS) for n in range(300, 330)}
    special_cases = {
        400: clean[200].replace(" ", "\n"),
        401: f"Q: {generate_text(1, 30)}",
        402: "my token=changeme ok",
    }
    labels = [(n, int(n in toxic)) for n in range(210, 325)]
    rows = [*(clean | toxic | special_cases).items(), *EDGE_CASE_ROWS]
    pieces_df = corpus_pipeline.run(
        spark,
        write_data_dir(spark, tmp_path, rows, labels, [(1, generate_text(1, 30))]),
    )

    tokenizer = encoders(queries.BYTE_VOCABULARY)[0]
    texts = {
        row.doc_id: tokenizer.decode(np.frombuffer(row.ids, "<u4")[:-1].tolist())
        for row in pieces_df.where("doc_id BETWEEN 200 AND 500").collect()
    }
    assert texts == clean | {402: "my token=[SECRET] ok"}
    edge_case_ids = collect_sorted_rows(
        pieces_df.where(
            "piece = 0 AND (doc_id BETWEEN 200 AND 500) IS NOT TRUE"
        ).select("doc_id")
    )
    assert [doc_id for (doc_id,) in edge_case_ids] == [
        None,
        -(2**63),
        0,
        1,
        4,
        4,
        5,
        2**63 - 1,
    ]


def test_writes_sequences_and_rejects_existing_output_dir(spark, tmp_path):
    data_dir = write_data_dir(
        spark, tmp_path, [(n, generate_text(n, 200)) for n in range(12)], [], []
    )
    output_dir = str(tmp_path / "sequences")
    sequences = corpus_pipeline.write_sequences(spark, data_dir, output_dir).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(12)
    )
    assert all(len(row.ids) == 4 * sum(row.lengths) <= 4 * 2048 for row in sequences)
    with pytest.raises(FileExistsError):
        corpus_pipeline.write_sequences(spark, data_dir, output_dir)


def test_stages_preserve_schema_and_accept_empty_tables(spark, tmp_path):
    data_dir = write_data_dir(spark, tmp_path, [], [], [])
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    *filter_stages, (_, final_stage) = corpus_pipeline.STAGES
    for _, stage in filter_stages:
        result_df = stage(spark, docs_df, data_dir)
        assert result_df.dtypes == docs_df.dtypes and result_df.collect() == []
    assert final_stage(spark, docs_df, data_dir).collect() == []


@pytest.mark.parametrize("query", [queries.packed_pieces, queries.repeated_words])
def test_task_retries_do_not_change_results(spark, request, tmp_path, query):
    rows = [(n, generate_text(n % 40, 90)) for n in range(60)]
    data_dir = write_data_dir(spark, tmp_path / "data", rows, [], [])
    expected = collect_sorted_rows(query(spark, data_dir))
    failure_marker_dir = request.getfixturevalue("failures")
    assert collect_sorted_rows(query(spark, data_dir)) == expected
    assert any(path.is_file() for path in failure_marker_dir.iterdir())


def test_toxicity_f1_score_on_held_out_sample_documents(spark, sample_dir):
    labels = dict(read_table_rows(sample_dir, "labels", "doc_id", "toxic"))
    scored_rows = queries.toxicity_scores(spark, sample_dir).where("held_out").collect()
    y_true, y_pred = np.array(
        [(labels[r.doc_id], r.predicted) for r in scored_rows if r.doc_id in labels]
    ).T
    assert 2 * (y_true & y_pred).sum() / (y_true.sum() + y_pred.sum()) >= 0.85


def test_extracts_articles_from_sample_pages(spark, sample_dir):
    def extract_article_text(page):
        inner_html = re.search("(?s)<article>(.*)</article>", page)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    pages = read_table_rows(sample_dir, "pages", "page_id", "url", "html")
    expected = [
        (page_id, url, extract_article_text(page), len(extract_article_text(page)))
        for page_id, url, page in pages
    ]
    assert collect_sorted_rows(
        queries.page_texts(spark, sample_dir)
    ) == collect_sorted_rows(expected)


def test_sample_corpus_packs_into_minimum_number_of_sequences(spark, sample_dir):
    pieces = queries.packed_pieces(spark, sample_dir).collect()
    min_sequences = math.ceil(sum(row.length for row in pieces) / 2048)
    assert len({row.sequence_id for row in pieces}) == min_sequences


@pytest.mark.parametrize(
    ("query", "table", "columns"),
    [
        (
            queries.secret_report,
            "documents",
            "doc_id n_assign n_access n_hex base_sha256 spans",
        ),
        (queries.simhash_groups, "documents", "doc_id fingerprint component_id"),
        (queries.token_file_index, "documents", "doc_id start n_tokens ids_crc32"),
        (queries.embedding_groups, "embeddings", "vec_id n_links component_id kept"),
        (
            queries.repeated_bytes,
            "documents",
            "doc_id n_bytes n_removed n_spans kept_sha256",
        ),
        (queries.repeated_words, "documents", "doc_id n_words n_removed kept_sha256"),
        (queries.benchmark_leaks, "documents", "doc_id contaminated n_items coverage"),
    ],
)
def test_query_returns_one_row_per_input_row(spark, sample_dir, query, table, columns):
    rows = collect_sorted_rows(query(spark, sample_dir).select(*columns.split()))
    assert [row[:1] for row in rows] == sorted(
        read_table_rows(sample_dir, table, columns.split()[0])
    )
    assert not any(None in row for row in rows)
