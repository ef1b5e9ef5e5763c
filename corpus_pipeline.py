"""A five-stage pipeline of ``cohorts.llm`` operators that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last return ``DOCUMENT_COLUMNS``; other input columns are dropped. Nulls, duplicate rows and ties
are handled as documented by each operator, and empty input produces empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohorts.llm import queries
from cohorts.llm.language import identify_languages, train_language_dictionaries
from cohorts.llm.mixing import mix_sources
from cohorts.llm.packing import pack_pieces
from cohorts.llm.secret_scan import redact_secrets
from cohorts.llm.simhash import drop_near_duplicates
from cohorts.llm.tokenizing import tokenize_and_split
from cohorts.workspace import materialize, new_folder, scratch_space

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train language identification on the labeled documents and drop documents it cannot confidently classify.

    Documents whose text is null or has no letters are dropped. A null ``lang`` is filled with the prediction.
    """
    predictions_df = identify_languages(
        docs.select(DOCUMENT_COLUMNS), train_language_dictionaries(docs)
    )
    return (
        predictions_df.filter("NOT rejected")
        .withColumn("lang", F.coalesce("lang", "lang_pred"))
        .select(DOCUMENT_COLUMNS)
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs.select(DOCUMENT_COLUMNS))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials with a placeholder and update ``n_chars``. Documents without credentials are unchanged."""
    redacted_df = redact_secrets(
        docs.select(*DOCUMENT_COLUMNS, F.col("text").alias("original"))
    )
    n_chars = F.when(F.col("text") != F.col("original"), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).select(DOCUMENT_COLUMNS)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Upsampled copies keep the original document id."""
    return mix_sources(docs.select(DOCUMENT_COLUMNS), queries.MIXTURE)


def pack_into_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row, including duplicates, into chunks of 16-bit token ids and pack them into sequences."""
    tokenizer_path = queries.resolve_tokenizer_path(queries.PACKING_TOKENIZER)
    chunks_df = tokenize_and_split(
        docs,
        tokenizer_path,
        queries.SEQUENCE_TOKENS,
        queries.END_OF_DOCUMENT_ID,
        id_bytes=2,
    )
    return pack_pieces(chunks_df, queries.SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_duplicates),
    ("secret_scan", remove_secrets),
    ("source_mixing", mix_to_weights),
    ("packing", pack_into_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run ``STAGES`` on the documents in the data directory ``sf_dir``.

    Each stage's output is written as Parquet to the shared directory and read back, so losing an executor
    reruns only that executor's tasks. Only the final output is retained, in ``out_dir`` if given.
    """
    *document_stages, (_, last_stage) = STAGES
    output_path = out_dir or new_folder(spark, "sequences")
    with scratch_space():
        docs = queries.read_corpus_table(spark, sf_dir)
        for _, stage in document_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        last_stage(spark, docs, sf_dir).write.parquet(output_path)
    return spark.read.parquet(output_path)
