"""Queries that run each operator with production settings on the tables in a data directory.

Texts, spans and ids are reported as counts and digests, which makes two runs easy to compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    array_min,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from stowline.llm import (
    decontamination,
    embedding_dedup,
    html_extraction,
    packing,
    secret_scan,
    simhash,
    substring_dedup,
    suffix_dedup,
    token_files,
    toxicity,
)
from stowline.llm.guess_cost import load_vocabulary_words
from stowline.llm.tokens import Vocabulary, resolve_tokenizer_path
from stowline.sources.storage import scratch_path
from stowline.sources.tables import load_table

BYTE_VOCABULARY = "byte_bpe_50k.json"
WORD_VOCABULARY = "word_bpe_49k.json"


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed 2048-token training sequences."""
    vocabulary = load_packing_vocabulary(spark, tokenizer_dir)
    pieces = packing.tokenize_and_split(_load_documents(spark, data_dir), vocabulary)
    return packing.pack(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def secret_report(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document's secret counts by rule and all spans as ``kind:start:end``.

    Secret values are omitted. A rule's span covers its full match. Spans are ordered by start
    offset, then by rule.
    """
    words = load_password_dictionary(tokenizer_dir)
    kind_order = lit([*secret_scan.RULE_KINDS, secret_scan.HIGH_ENTROPY_KIND])

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def to_span(secret: Column) -> Column:
        return struct(
            coalesce(secret.match_start, secret.start).alias("start"),
            array_position(kind_order, secret.kind).alias("rank"),
            secret.end.alias("end"),
            secret.kind.alias("kind"),
        )

    def format_spans(secrets: Column) -> Column:
        sorted_spans = sort_array(transform(secrets, to_span))
        formatted = transform(
            sorted_spans, lambda x: concat_ws(":", x.kind, x.start, x.end)
        )
        return array_join(formatted, ",")

    return secret_scan.with_secrets(_load_documents(spark, data_dir), words).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in secret_scan.RULE_KINDS
        ),
        sha2(format_spans(filter_by_kind(*secret_scan.RULE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
        array_min("secrets.guess_bits").alias("weakest_guess_bits"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_load_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the ``held_out`` labels."""
    docs = _load_documents(spark, data_dir)
    model = toxicity.train_toxicity(docs, load_training_labels(spark, data_dir))
    return toxicity.with_toxicity(docs, model).select(
        "doc_id",
        _is_held_out().alias("held_out"),
        "score",
        (col("score") >= toxicity.TOXICITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the documents as range-coded token files, then read them back and checksum the ids."""
    vocabulary = Vocabulary.load(
        spark, resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir), end_id=1
    )
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(_load_documents(spark, data_dir), path, vocabulary)
    stored = token_files.read_token_files(spark, path)
    return stored.withColumn("ids_crc32", crc32("ids")).drop("ids")


def embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count, its group, and whether deduplication keeps it."""
    groups = embedding_dedup.find_near_duplicate_vectors(
        load_table(spark, data_dir, "embeddings")
    )
    return groups.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url", "html")
    extracted = html_extraction.with_main_text(
        pages, html_extraction.train_extractor(pages)
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("bigint").alias("n_chars")
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings and report removal counts and a digest per document."""
    return suffix_dedup.remove_repeated_bytes(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        _total_length("removed").alias("n_removed"),
        size("removed").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def repeated_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 35-word windows and report removal counts and a digest per document."""
    return substring_dedup.remove_repeated_words(
        _load_documents(spark, data_dir)
    ).select(
        "doc_id",
        "n_words",
        _total_length("removed").alias("n_removed"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's contamination flag, leaked benchmark items and maximum coverage."""
    benchmark = load_table(spark, data_dir, "benchmark")
    return decontamination.with_leaks(
        _load_documents(spark, data_dir), benchmark
    ).select(
        "doc_id",
        (size("leaks") > 0).alias("contaminated"),
        size("leaks").cast("bigint").alias("n_items"),
        coalesce(array_max("leaks.coverage"), lit(0.0)).alias("coverage"),
        array_join(col("leaks.item_id").cast("array<string>"), ",").alias("items"),
    )


def load_packing_vocabulary(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> Vocabulary:
    """Load the tokenizer vocabulary used to pack training sequences."""
    return Vocabulary.load(
        spark, resolve_tokenizer_path(BYTE_VOCABULARY, tokenizer_dir), end_id=0
    )


def load_password_dictionary(tokenizer_dir: str | None = None) -> list[str]:
    """Load the dictionary used to estimate password strength."""
    return load_vocabulary_words(resolve_tokenizer_path(WORD_VOCABULARY, tokenizer_dir))


def load_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the labels, excluding the 25% held out for evaluation."""
    return load_table(spark, data_dir, "labels").where(~_is_held_out())


def _total_length(spans_col: str) -> Column:
    return aggregate(
        spans_col, lit(0).cast("bigint"), lambda acc, span: acc + span.end - span.start
    )


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "documents")
