"""Queries that run each operator with production settings on a full table from a data directory.

Each query returns a narrow report with one row per document, record or piece. Use the operators
directly to get the cleaned texts, token ids and files.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohorts.llm.documents import text_or_empty
from cohorts.llm.language import identify_languages, train_language_dictionaries
from cohorts.llm.mixing import MixtureConfig, plan_mixture
from cohorts.llm.packing import pack_pieces
from cohorts.llm.quality import LINE_RULES, apply_quality_rules
from cohorts.llm.secret_scan import ENTROPY_KIND, SECRET_FORMATS, find_secrets
from cohorts.llm.sharding import plan_shards
from cohorts.llm.simhash import group_near_duplicates
from cohorts.llm.token_counts import count_tokens, word_pieces_from_sentencepiece
from cohorts.llm.tokenizing import tokenize_and_split
from cohorts.llm.vector_search import quantize, top_inner_products
from cohorts.llm.warc import read_records, write_archives
from cohorts.workspace import new_folder

MIXTURE = MixtureConfig(weights=(5, 2, 1), budget=1.5, max_epochs=2)
NUM_SHARDS = 16
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT_ID = 0
NUM_NEIGHBOURS = 5
QUERY_ID_STEP = 50
# File names in the tokenizer directory.
PACKING_TOKENIZER = "byte_bpe_50k.json"
COUNTING_VOCABULARY = "piece_bpe_32k.model"


def read_corpus_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read ``<table_name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{table_name}.parquet")


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's findings as ``kind:start:end``, counts by kind, and a digest of known-format spans."""

    def format_spans(secrets: Column) -> Column:
        return F.array_join(
            F.transform(
                secrets, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_findings(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return find_secrets(read_corpus_table(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *(count_findings(fmt.kind) for fmt in SECRET_FORMATS),
        F.sha2(
            format_spans(F.filter("secrets", lambda span: span.kind != ENTROPY_KIND)),
            256,
        ).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_findings(ENTROPY_KIND),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC files in the shared directory, read them back, and return each record's metadata."""
    warc_dir = new_folder(spark, "warc")
    records = read_records(
        write_archives(read_corpus_table(spark, data_dir, "pages"), warc_dir), warc_dir
    )
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def word_piece_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the words, WordPiece tokens and unknown words in each document."""
    vocabulary = word_pieces_from_sentencepiece(
        resolve_tokenizer_path(COUNTING_VOCABULARY, tokenizer_dir)
    )
    token_counts = count_tokens(read_corpus_table(spark, data_dir), vocabulary)
    return token_counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words ``MIXTURE`` samples from each document, with its source's size and target."""
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    plan = plan_mixture(read_corpus_table(spark, data_dir), MIXTURE)
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training to measure accuracy."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = read_corpus_table(spark, data_dir)
    predictions = identify_languages(
        docs, train_language_dictionaries(docs.filter(~is_held_out))
    )
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's shard, slot, size in bytes (including a trailing newline) and text checksum.

    ``law`` is the sharding strategy and is always ``rows``: shards are balanced by row count. ``grown_shard``
    is null because this strategy does not keep assignments stable when a shard is added.
    """
    text = text_or_empty().cast("binary")
    docs = read_corpus_table(spark, data_dir)
    plan = plan_shards(
        docs, NUM_SHARDS, size=F.length(text).cast("long") + 1, text_crc32=F.crc32(text)
    )
    strategy = F.lit("rows").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    return plan.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard, "source"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hexadecimal fingerprint and the smallest id in its near-duplicate group."""
    groups = group_near_duplicates(read_corpus_table(spark, data_dir))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Report each document piece's position in the training sequences, with a checksum in place of its token ids."""
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_and_split(
        read_corpus_table(spark, data_dir),
        tokenizer_path,
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT_ID,
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document passes the quality rules, with the metrics behind the decision."""
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    removed_line_cols = [f"n_{rule}_lines" for rule in LINE_RULES]
    results = apply_quality_rules(read_corpus_table(spark, data_dir))
    return results.select(
        "doc_id", *count_cols, "base_failed", "kept", "lost_share", *removed_line_cols
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbours by inner product for each embedding whose id is a multiple of 50."""
    vectors = quantize(read_corpus_table(spark, data_dir, "embeddings"))
    return top_inner_products(
        vectors.filter(F.col("vec_id") % QUERY_ID_STEP == 0), vectors, NUM_NEIGHBOURS
    )
