"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints (Charikar 2002)."""

from itertools import islice, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohorts.functions.joins import lookup_join
from cohorts.llm.byte_index import link_similar_fingerprints
from cohorts.llm.components import connected_components, map_to_components
from cohorts.llm.documents import join_documents, extract_metadata, apply_text_udf
from cohorts.workspace import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42

_CONTENT_COLUMNS = ("text",)
_HASH_BATCH_SIZE = 2**15


def fingerprint(shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash of the full ``text`` as a long.

    ASCII letters are lowercased, and each shingle of ``shingle_words`` words is joined with spaces and
    hashed with XXH64. A text with fewer words forms a single shingle. A bit is set if it is set in more
    than half of the hashes, so a text that is null or has no words has fingerprint 0.
    """
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")

    def compute_simhash(text: bytes) -> tuple[int]:
        words = text.lower().split()
        shingles = map(
            b" ".join,
            zip(
                *(
                    islice(words, offset, None)
                    for offset in range(min(shingle_words, len(words)))
                )
            ),
        )
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64
        )
        bit_counts = np.zeros(64, np.int64)
        for start in range(0, len(hashes), _HASH_BATCH_SIZE):
            bits = np.unpackbits(
                hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8)
            )
            bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
        return (int(np.packbits(bit_counts > len(hashes) // 2).view(np.int64)[0]),)

    return apply_text_udf(lambda: compute_simhash, "fingerprint long")["fingerprint"]


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and near-duplicate ``component_id``.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits, and each connected
    component is identified by its smallest id. Fingerprints are deduplicated before the search, so any
    number of exact duplicates is a single entry. The search has no false negatives.

    Null and empty texts have fingerprint 0 and are linked like any other. Long texts are not truncated.
    Duplicate rows are preserved. Null ids are skipped when choosing ``component_id``, so it is null only
    if every id in the component is null. Other columns are ignored, and empty input gives empty output.
    """
    metadata = extract_metadata(
        docs, _CONTENT_COLUMNS, fingerprint=fingerprint(shingle_words)
    )
    members = _members(metadata, max_distance)
    groups = members.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("rows").alias("rows")
    )
    component_ids = groups.filter("rows > 1").select(
        "component", F.col("first.key.doc_id").alias("component_id")
    )
    component_lookup = lookup_join(members, component_ids, ["component"]).select(
        "fingerprint", "component_id"
    )
    return lookup_join(metadata, component_lookup, ["fingerprint"], "left").select(
        "key.doc_id",
        "fingerprint",
        F.coalesce("component_id", "key.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the row with the smallest id in each ``group_near_duplicates`` component, with all its columns.

    Exactly one row per component is kept, even with null ids, non-unique ids or duplicate rows.
    """
    members = _members(
        extract_metadata(
            docs, _CONTENT_COLUMNS, fingerprint=fingerprint(shingle_words)
        ),
        max_distance,
    )
    return join_documents(
        docs,
        _CONTENT_COLUMNS,
        members.groupBy("component")
        .agg(F.min("first")["key"].alias("key"))
        .select("key"),
    )


def _members(metadata: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct ``fingerprint`` with its count (``rows``), smallest key (``first``) and ``component``."""
    min_key = F.min(F.struct(F.col("key.doc_id").isNull().alias("lacks_id"), "key"))
    fingerprints = materialize(
        metadata.groupBy("fingerprint").agg(
            min_key.alias("first"), F.count("*").alias("rows")
        )
    )
    components = connected_components(
        link_similar_fingerprints(fingerprints, max_distance)
    )
    return materialize(
        map_to_components(
            fingerprints.withColumn("component", F.col("fingerprint")),
            "component",
            components,
        )
    )
