"""Shared helpers for document operators: word counts, document keys, and joining decisions back to documents.

Operators that compare documents first build a narrow table with ``extract_metadata``, compute their
decisions on it, and call ``join_documents`` only at the end, so each text is shuffled at most once.
"""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cohorts.functions.frames import get_shuffle_partitions, with_column_no_pushdown
from cohorts.functions.joins import lookup_join
from cohorts.workspace import materialize

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Characters that are frequent in markup and spam but rare in prose.
SYMBOLS = "#*$%&|<>"
# Join keys with more rows than this are spread across tasks to avoid skew.
HOT_KEY_THRESHOLD = 10_000

TextProcessor = Callable[[bytes], tuple]


def text_or_empty(column: str = "text") -> Column:
    """Return ``column`` as a string, with nulls replaced by the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def word_count() -> Column:
    """Return the number of words in the ``text`` column."""
    return F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Evaluate ``struct_expr`` once per row and add its fields as columns, overwriting any with the same name."""
    temp_col = unique_column_name(df, "record")
    struct_df = with_column_no_pushdown(df, temp_col, struct_expr)
    return struct_df.withColumns(
        {
            field: F.col(temp_col)[field]
            for field in struct_df.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def apply_text_udf(make_processor: Callable[[], TextProcessor], schema: str) -> Column:
    """Apply a Python function to the UTF-8 bytes of each text, returning a struct column with ``schema``.

    ``make_processor`` runs once per task. Only the text column is sent to Python, in Arrow batches.
    """
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        process = make_processor()
        for batch in batches:
            yield pa.array([process(text.as_py()) for text in batch], arrow_type)

    return F.arrow_udf(process_batches, return_type)(text_or_empty().cast("binary"))


def extract_metadata(
    docs: DataFrame, content_cols: Sequence[str], **metadata_exprs: Column
) -> DataFrame:
    """Scan the documents once and materialize ``metadata_exprs`` for each row, with its ``key`` and a unique ``row`` id.

    The key combines ``doc_id`` with a hash of ``content_cols``, so it also distinguishes documents with
    null or non-unique ids. Only duplicate rows have equal keys. Sorting by key and then by row therefore
    has no ties, and gives the same result regardless of input partitioning and order.
    """
    columns = [expr.alias(name) for name, expr in metadata_exprs.items()]
    return materialize(
        docs.select(
            _key(content_cols).alias("key"),
            F.monotonically_increasing_id().alias("row"),
            *columns,
        )
    )


def join_documents(
    docs: DataFrame, content_cols: Sequence[str], decisions: DataFrame
) -> DataFrame:
    """Join each row of ``decisions`` to its document on the ``key`` from ``extract_metadata``.

    Assumes few decisions per key. The other columns of ``decisions`` are added, overwriting any with the
    same name. Documents are deduplicated by key, keeping an arbitrary row; duplicates are combined before
    the shuffle, which the join then reuses.
    """
    deduplicated_docs = _key_documents(docs, content_cols, decisions).dropDuplicates(
        ["key"]
    )
    return _merge_decision_columns(
        deduplicated_docs.join(_key_decisions(decisions).hint("merge"), "key"),
        docs,
        decisions,
    )


def join_documents_salted(
    docs: DataFrame,
    content_cols: Sequence[str],
    decisions: DataFrame,
    hot_repeats: int = HOT_KEY_THRESHOLD,
) -> DataFrame:
    """Join like ``join_documents``, but handle skewed keys, such as a large group of duplicates with null ids.

    For keys with more than ``hot_repeats`` decisions, the decisions are repartitioned across all tasks and
    the document is replicated to them. This affects only how the work is distributed, not the result.
    """
    decisions = materialize(decisions)
    hot_keys = materialize(
        decisions.groupBy("key")
        .count()
        .where(F.col("count") > hot_repeats)
        .select("key")
    )
    if hot_keys.isEmpty():
        return join_documents(docs, content_cols, decisions)
    non_hot_joined = join_documents(
        docs, content_cols, lookup_join(decisions, hot_keys, ["key"], "anti")
    )
    hot_docs = lookup_join(
        _key_documents(docs, content_cols, decisions), hot_keys, ["key"], "semi"
    ).dropDuplicates(["key"])
    hot_decisions = lookup_join(
        _key_decisions(decisions), hot_keys, ["key"], "semi"
    ).repartition(get_shuffle_partitions(docs.sparkSession))
    return non_hot_joined.union(
        _merge_decision_columns(
            lookup_join(hot_decisions, hot_docs, ["key"]), docs, decisions
        )
    )


def _key_documents(
    docs: DataFrame, content_cols: Sequence[str], decisions: DataFrame
) -> DataFrame:
    # The join key types must match, including nullability, or the join would cast one and shuffle the texts again.
    return docs.select(
        _key(content_cols).cast(decisions.schema["key"].dataType).alias("key"),
        F.struct("*").alias("doc"),
    )


def _key_decisions(decisions: DataFrame) -> DataFrame:
    return decisions.select("key", F.struct("*").alias("decision"))


def _merge_decision_columns(
    joined: DataFrame, docs: DataFrame, decisions: DataFrame
) -> DataFrame:
    decision_col = unique_column_name(docs, "decision")
    decision_fields = {
        name: F.col(decision_col)[name] for name in decisions.columns if name != "key"
    }
    return (
        joined.select("doc.*", F.col("decision").alias(decision_col))
        .withColumns(decision_fields)
        .drop(decision_col)
    )


def _key(content_cols: Sequence[str]) -> Column:
    return F.struct(
        F.col("doc_id").alias("doc_id"),
        F.xxhash64(*map(F.xxhash64, content_cols)).alias("content"),
    )
