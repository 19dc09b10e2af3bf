"""Build word shingle sets for documents and cheaply bound each set's overlap with any other."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from degreewatch.llm.batches import (
    Columns,
    map_blocks,
    map_groups,
    utf8,
    with_computed_columns,
)
from degreewatch.llm.hashing import slice_hashes, window_hashes
from degreewatch.llm.ragged import Ragged, run_start_mask, ranges
from degreewatch.llm.words import lower_ascii, split_words

_SHINGLES_PER_BUCKET = 1 << 20
_PACKING_BLOCK_BYTES = 1 << 21
_MULTIPLE_OWNERS = 0


def build_shingle_sets(texts: pa.Array, width: int) -> Ragged:
    """Return the sorted, distinct hashes of each text's ``width``-word shingles.

    ASCII letters are lowercased. A text with fewer than ``width`` words has a single shingle
    containing all of them.
    """
    words = split_words(lower_ascii(Ragged.of_binary(texts))).hashes
    lengths = np.where(words.lengths > 0, np.maximum(words.lengths, width), 0)
    padded = Ragged.of_lengths(np.zeros(lengths.sum(), np.uint64), lengths)
    padded.values[ranges(padded.offsets[:-1], words.lengths)] = words.values
    starts = padded.window_starts(width)
    shingles = Ragged(
        window_hashes(padded.values, width)[starts.values], starts.offsets
    )
    for row in shingles:
        row.sort()
    distinct_mask = run_start_mask(shingles.values)
    distinct_mask[shingles.offsets[:-1][lengths > 0]] = True
    return shingles.where(distinct_mask)


def _set_ids(sets: Ragged) -> np.ndarray:
    return slice_hashes(sets.values, sets.offsets[:-1], sets.offsets[1:]).view(np.int64)


def with_set_id(documents: DataFrame, width: int) -> DataFrame:
    """Add the size (``n_shingles``) and fingerprint (``set_id``) of each ``text``'s shingle set."""

    def summarize_sets(block: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(block["text"], width)
        return {"n_shingles": sets.lengths, "set_id": _set_ids(sets)}

    return with_computed_columns(
        documents, [utf8("text")], summarize_sets, "n_shingles BIGINT, set_id BIGINT"
    )


def with_shingles(documents: DataFrame, width: int) -> DataFrame:
    """Add each ``text``'s shingle set as the array column ``shingles``."""

    def compute_shingles(block: pa.RecordBatch) -> Columns:
        sets = build_shingle_sets(block["text"], width)
        return {"shingles": Ragged(sets.values.view(np.int64), sets.offsets).to_lists()}

    return with_computed_columns(
        documents, [utf8("text")], compute_shingles, "shingles ARRAY<BIGINT>"
    )


def count_unique_shingles(
    documents: DataFrame, width: int, fraction: float, total_shingles: int
) -> DataFrame:
    """Return ``n_private`` per ``set_id``: a lower bound on the shingles unique to that set.

    The bound samples the same ``fraction`` of the hash range in all documents and truncates hashes
    to 32 bits within each bucket. Both optimizations can only lower it. Shingles are deduplicated
    within each block before the shuffle. Shingles and their owning set ids are shuffled as packed
    arrays rather than as rows. The bucket count scales with ``total_shingles``, the sum of all set
    sizes.
    """
    n_partitions = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(n_partitions, int(total_shingles * fraction) // _SHINGLES_PER_BUCKET)
    bucketize = partial(
        _bucket_shingles,
        width=width,
        buckets=buckets,
        step=int(2**63 * fraction) // buckets,
    )
    schema = "bucket INT, owners BINARY"
    texts = documents.select(utf8("text"))
    bucketed = map_blocks(
        texts, bucketize, f"{schema}, shingles BINARY", _PACKING_BLOCK_BYTES
    )
    find_unique = partial(_find_unique_shingles, buckets=buckets)
    sole_owners = map_groups(bucketed, "bucket", find_unique, schema, n_groups=buckets)
    counts_schema = "set_id BIGINT, n_private BIGINT"
    return map_groups(
        sole_owners, "bucket", _count_by_owner, counts_schema, n_groups=buckets
    )


def _bucket_shingles(
    block: pa.RecordBatch, width: int, buckets: int, step: int
) -> Columns:
    sets = build_shingle_sets(block["text"], width)
    sampled = sets.where(sets.values >> 1 < buckets * step)
    shingles, owners = _resolve_shingle_owners(
        sampled.values >> 1, sampled.spread(_set_ids(sets))
    )
    return _pack_buckets(
        shingles // step, shingles=shingles.astype(np.uint32), owners=owners
    )


def _find_unique_shingles(bucket: pa.RecordBatch, buckets: int) -> Columns:
    shingles = _unpack_array(bucket["shingles"], np.uint32)
    _, owners = _resolve_shingle_owners(
        shingles, _unpack_array(bucket["owners"], np.int64)
    )
    owners = np.sort(owners[owners != _MULTIPLE_OWNERS].view(np.uint64))
    return _pack_buckets((owners >> 32) * buckets >> 32, owners=owners)


def _count_by_owner(bucket: pa.RecordBatch) -> Columns:
    set_ids, counts = np.unique(
        _unpack_array(bucket["owners"], np.int64), return_counts=True
    )
    return {"set_id": set_ids, "n_private": counts}


def _pack_buckets(buckets: np.ndarray, **arrays: np.ndarray) -> Columns:
    """Return one row per run of equal bucket ids, with its slice of each array packed as bytes."""
    run_starts = np.flatnonzero(run_start_mask(buckets))
    offsets = np.append(run_starts, len(buckets))
    packed = {
        name: Ragged(values, offsets).to_binary() for name, values in arrays.items()
    }
    return {"bucket": buckets[run_starts], **packed}


def _unpack_array(packed: pa.Array, dtype: type) -> np.ndarray:
    return Ragged.of_binary(packed).values.view(dtype)


def _resolve_shingle_owners(
    shingles: np.ndarray, owners: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct shingles and their set ids (``_MULTIPLE_OWNERS`` if shared)."""
    order = np.argsort(shingles)
    shingles, owners = shingles[order], owners[order]
    is_first = run_start_mask(shingles)
    sole_owners = owners[is_first]
    sole_owners[(np.cumsum(is_first) - 1)[run_start_mask(owners) & ~is_first]] = (
        _MULTIPLE_OWNERS
    )
    return shingles[is_first], sole_owners
