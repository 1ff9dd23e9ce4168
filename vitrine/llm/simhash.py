"""Grouping near-duplicate documents by the Hamming distance of their SimHash fingerprints."""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct
from xxhash import xxh64_digest

from vitrine.llm.batches import as_bytes, sliced_udf
from vitrine.llm.tables import (
    DOCUMENT_KEY,
    document_key,
    alias_columns,
    deduplicate_rows,
)
from vitrine.llm.vantage_trees import SHARD_SIZE, find_near_duplicate_edges
from vitrine.operators.components import connected_components
from vitrine.operators.skew import broadcast_if_small, join_with_lookup
from vitrine.sources.scratch import (
    materialize,
    materialize_and_count,
    temp_scratch_folder,
)

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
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
    hashes = map(xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_votes = np.zeros(64, np.int64)
    while digests := b"".join(islice(hashes, _SHINGLES_PER_BATCH)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(bits)
    return int.from_bytes(np.packbits(bit_votes > 0), signed=True)


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    return pa.array(
        [_compute_fingerprint(text, shingle_words) for text in as_bytes(texts)],
        pa.int64(),
    )


def _find_canonical_documents(
    fingerprints: DataFrame, max_distance: int, shard_size: int, scratch_dir: str
) -> DataFrame:
    """Map each distinct fingerprint to ``first``, the document with the smallest key in its connected component."""
    materialize_temp = partial(materialize, parent=scratch_dir)
    distinct = materialize_temp(
        fingerprints.groupBy("fingerprint").agg(
            F.min(struct(*DOCUMENT_KEY, "doc_id")).alias("first")
        )
    )
    edges = find_near_duplicate_edges(
        distinct.select("fingerprint"), max_distance, shard_size, scratch_dir
    )
    components = connected_components(edges).toDF("fingerprint", "component")
    canonical_docs = materialize_temp(
        components.join(distinct, "fingerprint")
        .groupBy("component")
        .agg(F.min("first").alias("leader"))
    )
    canonical_lookup = join_with_lookup(
        components, canonical_docs, "component", "inner", spread_by="fingerprint"
    )
    canonical_col = coalesce("leader", "first").alias("first")
    return materialize_temp(
        distinct.join(canonical_lookup, "fingerprint", "left").select(
            "fingerprint", canonical_col
        )
    )


def group_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Return each row's ``doc_id``, document key, ``fingerprint`` and near-duplicate group.

    ``component_id`` is the smallest id in the connected component, and ``is_first`` marks that canonical document.
    Text is ASCII-lowercased and split on ASCII whitespace. A fingerprint bit is set if it is set in the XXH64 of more
    than half of the shingles, counting repeats. Fingerprints within Hamming distance ``max_distance`` are connected.
    Exact duplicates share a fingerprint, so they enter the search only once.

    Text shorter than a shingle forms one shingle. Null or blank text has fingerprint 0, which is matched like any
    other. Null ids sort last. Rows with the same id and text count as one document; other columns are ignored.
    """
    fingerprint = sliced_udf(partial(_compute_fingerprints, shingle_words), pa.int64())(
        "text"
    )
    is_first = (col("doc") == col("first.doc")) & (
        col("variant") == col("first.variant")
    )
    with temp_scratch_folder(docs.sparkSession) as scratch_dir:
        fingerprints = materialize(
            docs.select(
                "doc_id", *alias_columns(**document_key(), fingerprint=fingerprint)
            ),
            scratch_dir,
        )
        canonical_docs = _find_canonical_documents(
            fingerprints, max_distance, shard_size, scratch_dir
        )
        grouped = join_with_lookup(
            fingerprints, canonical_docs, "fingerprint", "inner", spread_by="variant"
        )
        return materialize(
            grouped.select(
                *fingerprints.columns,
                *alias_columns(component_id=col("first.doc_id"), is_first=is_first),
            )
        )


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return one unchanged row for each group's canonical document, even if that document has duplicate rows."""
    canonical_keys = (
        groups.where("is_first").groupBy(*DOCUMENT_KEY).agg(count("*").alias("n_rows"))
    )
    canonical_keys, n_duplicate_keys = materialize_and_count(
        canonical_keys, col("n_rows") > 1
    )
    canonical_rows = docs.select(
        *alias_columns(row=struct("*"), **document_key())
    ).join(broadcast_if_small(canonical_keys), DOCUMENT_KEY)
    unique_rows = canonical_rows.where("n_rows = 1").select("row.*")
    if not n_duplicate_keys:
        return unique_rows
    return unique_rows.union(
        deduplicate_rows(canonical_rows.where("n_rows > 1")).select("row.*")
    )
