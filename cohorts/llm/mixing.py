"""Mix sources to target weights, using full epochs followed by weighted sampling without replacement.

Sampling follows Efraimidis and Spirakis (2006): each document gets an exponential random key divided
by its quality, and a source's documents are selected in key order until its budget is met.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohorts.functions.joins import lookup_join
from cohorts.functions.ranking import uniform
from cohorts.llm.documents import (
    SYMBOLS,
    join_documents_salted,
    extract_metadata,
    unique_column_name,
    text_or_empty,
    word_count,
)
from cohorts.llm.prefix_sums import with_prefix_sums
from cohorts.workspace import materialize

_CONTENT_COLUMNS = ("text", "source")


@dataclass(frozen=True)
class MixtureConfig:
    """Configuration for how much to sample from each source.

    Attributes:
        weights: A mapping from source name to weight, where unlisted sources get 0; or a sequence of
            weights assigned cyclically to the sources in code point order, with null last.
        budget: The size of the mixture, as a multiple of the corpus size.
        max_epochs: The maximum number of copies of a document. A source's shortfall is redistributed
            to the other sources.
        seed: The random seed for sampling.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_epochs: int = 2
    seed: int = 42

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(weights) < 0 or self.budget < 0 or self.max_epochs < 1:
            raise ValueError(
                "a mixture needs weights and a budget that are not negative, and at least one epoch"
            )


def prose_quality() -> Column:
    """Return a sampling weight that is 1 for plain prose and halves for every 5% of the text that is symbols."""
    text = text_or_empty()
    symbol_fraction = F.regexp_count(text, F.lit(f"[{SYMBOLS}]")) / F.greatest(
        F.length(text), F.lit(1)
    )
    return F.pow(0.5, 20 * symbol_fraction)


def plan_mixture(
    docs: DataFrame,
    config: MixtureConfig,
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Return each row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target``, ``copies`` and join ``key``.

    ``size`` defaults to the word count, and ``quality`` to ``prose_quality``. Each document is included
    once per full epoch in its source's target. The rest of the target is sampled up to the nearest
    document boundary, so a source deviates from its target by at most half a document.

    Null is treated as a separate source. A null or negative size counts as 0, as does a null or empty text,
    and a source of size 0 contributes nothing. Documents without a positive quality are sampled last. Ties
    are broken by id, and ids may be null or non-unique; duplicate rows count separately. Documents are never
    truncated. The result is deterministic regardless of input partitioning and order. Other columns are
    ignored, and empty input gives empty output.
    """
    metadata = extract_metadata(
        docs,
        _CONTENT_COLUMNS,
        origin=F.struct(
            F.col("source").isNull().alias("is_null"),
            F.col("source").cast("string").alias("name"),
        ),
        size=F.greatest(
            (word_count() if size is None else size).cast("long"), F.lit(0)
        ),
        quality=F.nanvl(
            (prose_quality() if quality is None else quality).cast("double"), F.lit(0.0)
        ),
    )
    exponential = -F.log1p(-uniform(config.seed, "key"))
    sampling_key = F.when(
        F.col("quality") > 0, exponential / F.col("quality")
    ).otherwise(float("inf"))
    cumulative_sizes = with_prefix_sums(
        metadata.withColumn("draw", sampling_key),
        ["origin"],
        ["draw", "key", "row"],
        ahead=F.col("size"),
    )
    sources = materialize(
        metadata.groupBy("origin").agg(F.sum("size").alias("source_size"))
    )

    full_epochs = F.zeroifnull(F.floor(F.try_divide("target", "source_size")))
    is_sampled = F.col("ahead") + F.col("size") / 2 < F.col(
        "target"
    ) - full_epochs * F.col("source_size")
    return lookup_join(
        cumulative_sizes, _with_targets(sources, config), ["origin"]
    ).select(
        "key.doc_id",
        F.col("origin.name").alias("source"),
        "size",
        "source_size",
        "target",
        (full_epochs + is_sampled.cast("int")).cast("int").alias("copies"),
        "key",
    )


def mix_sources(
    docs: DataFrame,
    config: MixtureConfig,
    size: Column | None = None,
    quality: Column | None = None,
) -> DataFrame:
    """Build the mixture: each document, with all its columns, appears once per copy assigned by ``plan_mixture``."""
    copies_col = unique_column_name(docs, "copies")
    plan = plan_mixture(docs, config, size, quality)
    selected_docs = join_documents_salted(
        docs,
        _CONTENT_COLUMNS,
        plan.filter("copies > 0").select("key", F.col("copies").alias(copies_col)),
    )
    return selected_docs.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(copies_col)


def _with_targets(sources: DataFrame, config: MixtureConfig) -> DataFrame:
    """Add each source's ``target`` by water-filling: its weight times a common level, capped at its limit.

    As the level rises, sources saturate in order of limit / weight. Assuming that any prefix of them is
    saturated gives a lower bound on the level, so the correct level is the maximum of those bounds. This
    redistributes all shortfalls in one pass, for any number of sources.
    """
    sources = _with_weights(sources, config.weights).withColumn(
        "limit", F.col("source_size") * config.max_epochs
    )
    weighted = sources.filter("weight > 0").withColumn(
        "headroom", -F.col("limit") / F.col("weight")
    )
    unsaturated_totals = with_prefix_sums(
        weighted,
        [],
        ["headroom", "origin"],
        open_limit=F.col("limit"),
        open_weight=F.col("weight"),
    )

    totals = sources.agg(
        F.sum("source_size"), F.sum(F.when(F.col("weight") > 0, F.col("limit")))
    ).first()
    corpus_size, total_limit = (total or 0 for total in totals)
    saturated_size = total_limit - F.col("open_limit") - F.col("limit")
    candidate_levels = (config.budget * corpus_size - saturated_size) / (
        F.col("open_weight") + F.col("weight")
    )
    level = unsaturated_totals.agg(F.max(candidate_levels)).first()[0] or 0.0
    return sources.select(
        "origin",
        "source_size",
        F.least("limit", level * F.col("weight")).alias("target"),
    )


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = (
            F.when(F.col("origin.name").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
    numbered = with_prefix_sums(sources, [], ["origin"], number=F.lit(1))
    cyclic_weight = F.lit([float(weight) for weight in weights])[
        (F.col("number") % len(weights)).cast("int")
    ]
    return materialize(numbered.withColumn("weight", cyclic_weight))
