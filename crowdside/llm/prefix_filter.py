"""Candidate generation for an exact Jaccard join on lines, via prefix, length and positional filters.

Given a global token order, two similar sets must share a token in their prefixes (Xiao et al.,
"Efficient Similarity Joins for Near Duplicate Detection", 2008), so only the prefixes are shuffled,
as postings. Two more lossless filters avoid most verifications: a bitmap gives a lower bound on
the number of differing tokens (Sandes et al., "Bitmap Filter", 2020), and large sets, whose bitmaps
are less selective, get a few extra prefix tokens and must share that many more (Wang et al.,
"Can We Beat the Prefix Filtering?", 2012).

A DataFrame of sets has the schema ``SET_SCHEMA``. ``prefix`` holds 32-bit token keys, rarest first,
and each token flips one of the 128 bits in ``low_bits`` and ``high_bits``. ``sketch`` is four
MinHash bytes. It prunes no pairs and only decides which candidates count toward early termination.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdside.llm.buckets import partition_records, reduce_buckets, take
from crowdside.llm.jaccard import JaccardThreshold
from crowdside.llm.totals import aggregate_array
from crowdside.llm.words import mix64, chunk_by_weight, concat_ranges

SET_SCHEMA = "doc_id long, line_no int, size int, low_bits long, high_bits long, sketch int, prefix binary"

_POSTING_DTYPE = np.dtype(
    [
        ("doc_id", "<i8"),
        ("low_bits", "<u8"),
        ("high_bits", "<u8"),
        ("line_no", "<i4"),
        ("size", "<i4"),
        ("sketch", "<u4"),
        ("key", "<u4"),
        ("place", "<i4"),
        ("role", "u1"),
    ]
)

# Role flags of a posting: it is indexed, it probes for matches, it probes only one shard of its list.
_LISTED, _SEEKING, _PARTIAL = 1, 2, 4

_NUM_SLOTS = 1 << 20

# Approximates corpus order closely enough for a probe to start near its matches.
_LINE_STRIDE = 4099

_MATCH_SCHEMA = "doc_id long, line_no int, other_id long, other_no int, needed int"


@dataclass(frozen=True)
class SearchLimits:
    """Similarity threshold and limits for one candidate search."""

    threshold: JaccardThreshold
    partners: (
        int  # a probe stops early once it has found more promising candidates than this
    )
    list_rows: int  # longer posting lists are split into shards of about this size
    across_shards: (
        bool  # whether a posting probes every shard of its list or only its own
    )


def prefix_lengths(sizes: np.ndarray, threshold: JaccardThreshold) -> np.ndarray:
    """Return the prefix length, i.e. how many of the rarest tokens to index, for each set size."""
    lengths = (
        sizes - threshold.least_size(sizes) + 1 + _extra_prefix_tokens(sizes, threshold)
    )
    return np.minimum(lengths, sizes)


def count_postings(sets: DataFrame) -> np.ndarray:
    """Count the prefix tokens of ``sets`` in each slot of a fixed-size hash table."""

    def update_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(counts, _slot_indices(_prefix_keys(batch)[0]), 1)

    return aggregate_array(sets.select("prefix"), update_counts, _NUM_SLOTS)


def find_candidate_pairs(
    sets: DataFrame,
    index_counts: np.ndarray,
    probe_counts: np.ndarray,
    limits: SearchLimits,
) -> DataFrame:
    """Pair each line flagged ``is_seeking`` with earlier candidates (``other_id``, ``other_no``).

    A line whose search was incomplete is also paired with itself. For any other line, the pairs
    include every earlier line that meets the threshold. ``index_counts`` and ``probe_counts`` are
    the posting counts of all lines and of the flagged lines, respectively.
    """
    rows_per_shard = limits.list_rows + 2 * int(index_counts.mean())
    shard_counts = -(
        -np.stack(
            [index_counts * (index_counts > 1) * (probe_counts > 0), probe_counts]
        )
        // rows_per_shard
    )
    shard_counts = shard_counts.astype(np.min_scalar_type(shard_counts.max()))
    shard_counts_bc = sets.sparkSession.sparkContext.broadcast(shard_counts)

    def build_batch_postings(batch: pa.RecordBatch) -> np.ndarray:
        return _build_postings(batch, shard_counts_bc.value, limits.across_shards)

    partitioned = partition_records(
        sets,
        build_batch_postings,
        int(index_counts[probe_counts > 0].sum()) // limits.list_rows,
    )
    return (
        reduce_buckets(
            partitioned,
            _POSTING_DTYPE,
            lambda bucket: _PostingLists(bucket, limits).matches(),
            _MATCH_SCHEMA,
        )
        .groupBy("doc_id", "line_no", "other_id", "other_no")
        .agg((F.count("*") >= F.max("needed")).alias("shares_enough"))
        .where("shares_enough")
        .drop("shares_enough")
    )


def _extra_prefix_tokens(sizes: np.ndarray, threshold: JaccardThreshold) -> np.ndarray:
    return threshold.least_size(sizes) // 64


def _prefix_keys(sets: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated keys of all prefixes and the length of each prefix."""
    prefixes = sets["prefix"].cast(pa.large_binary())
    _, offsets, keys = prefixes.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(prefixes) + 1, 8 * prefixes.offset)
    return np.frombuffer(keys[bounds[0] : bounds[-1]], "<u4"), np.diff(bounds) // 4


def _slot_indices(keys: np.ndarray) -> np.ndarray:
    return (keys & (_NUM_SLOTS - 1)).astype(int)


def _build_postings(
    sets: pa.RecordBatch, shard_counts: np.ndarray, across_shards: bool
) -> np.ndarray:
    """Build the postings of the lists that are probed. Each shard of a list gets its own key."""
    keys, lengths = _prefix_keys(sets)
    key_indices = np.flatnonzero(shard_counts[0][_slot_indices(keys)])
    set_indices = np.repeat(np.arange(len(sets)), lengths)[key_indices]
    postings = np.empty(len(key_indices), _POSTING_DTYPE)
    for name in ("doc_id", "line_no", "size", "low_bits", "high_bits", "sketch"):
        postings[name] = sets[name].to_numpy().view(_POSTING_DTYPE[name])[set_indices]
    postings["key"], postings["place"] = (
        keys[key_indices],
        concat_ranges(0, lengths)[key_indices],
    )
    is_probe = sets["is_seeking"].to_numpy(zero_copy_only=False)
    postings["role"] = (_LISTED + _SEEKING * is_probe)[set_indices]

    is_sharded = shard_counts[0][_slot_indices(postings["key"])] > 1
    if not is_sharded.any():
        return postings
    sharded = postings[is_sharded]
    n_rows, n_cols = shard_counts[:, _slot_indices(sharded["key"])].astype(int)
    line_hash = mix64(
        mix64(sharded["doc_id"].astype(np.uint64))
        + sharded["line_no"].astype(np.uint64)
    )
    salt = (line_hash >> np.uint64(1)).astype(np.int64)
    if not across_shards:
        sharded["role"] |= _PARTIAL
        return np.concatenate(
            [postings[~is_sharded], _filter_to_tile(sharded, salt % n_rows, 0)]
        )

    # Replicate over a grid whose rows are the index shards and whose columns are the probe shards.
    indexed = _filter_to_tile(
        np.repeat(sharded, n_cols),
        np.repeat(salt % n_rows, n_cols),
        concat_ranges(0, n_cols),
    )
    n_rows = n_rows * (sharded["role"] & _SEEKING > 0)
    probes = _filter_to_tile(
        np.repeat(sharded, n_rows),
        concat_ranges(0, n_rows),
        np.repeat(salt % n_cols, n_rows),
    )
    indexed["role"], probes["role"] = _LISTED, _SEEKING
    return np.concatenate([postings[~is_sharded], indexed, probes])


def _filter_to_tile(
    postings: np.ndarray, row: np.ndarray, column: np.ndarray | int
) -> np.ndarray:
    postings["key"] ^= mix64((row << 32 | column).astype(np.uint64)).astype(np.uint32)
    return postings


class _PostingLists:
    """The posting lists of one bucket, each sorted by set size and then by corpus position."""

    def __init__(self, postings: np.ndarray, limits: SearchLimits):
        sort_keys = postings["key"].astype(np.int64) << 31 | postings["size"]
        order = np.argsort(postings["doc_id"] * _LINE_STRIDE + postings["line_no"])
        order = order[np.argsort(sort_keys[order], kind="stable")]
        postings = take(postings, order)
        self._search = limits
        self._by_size = sort_keys[order]
        self._doc_id = postings["doc_id"]
        self._line_no = postings["line_no"]
        self._sketch = postings["sketch"]
        self._role = postings["role"].copy()
        self._low = postings["low_bits"].copy()
        self._high = postings["high_bits"].copy()
        self._size = postings["size"].astype(int)
        self._place = postings["place"].astype(int)

    def matches(self) -> Iterator[pa.RecordBatch]:
        """Yield matches by scanning each probe's list backwards, with wraparound, in doubling strides.

        A line with many near-duplicates finds its candidates in the first steps, so the runtime
        and output rows for such a group are linear in its size.
        """
        indexed, probes = (
            np.flatnonzero(self._role & role) for role in (_LISTED, _SEEKING)
        )
        starts, lengths = self._stretches(probes, indexed)
        probe_offsets = np.clip(np.searchsorted(indexed, probes) - starts, 0, lengths)
        ends = starts + lengths
        n_promising = np.zeros(len(probes), int)
        n_scanned = 0
        stride = 16
        active = np.flatnonzero(lengths)
        while len(active):
            strides = np.minimum(lengths[active] - n_scanned, stride)
            for chunk in chunk_by_weight(strides, 1 << 16):
                probe_idx = np.repeat(active[chunk], strides[chunk])
                offsets = -concat_ranges(
                    n_scanned + 1 - probe_offsets[active[chunk]], strides[chunk]
                )
                candidates = indexed[
                    np.where(offsets < 0, ends[probe_idx], starts[probe_idx]) + offsets
                ]
                passed = self._passing(probes[probe_idx], candidates)
                probe_idx = probe_idx[passed]
                candidates = candidates[passed]
                is_promising = self._is_promising(probes[probe_idx], candidates).astype(
                    int
                )
                n_prior = np.cumsum(is_promising) - is_promising
                n_prior += (
                    n_promising[probe_idx]
                    - n_prior[np.searchsorted(probe_idx, probe_idx)]
                )
                np.add.at(n_promising, probe_idx, is_promising)
                # Emit every candidate before the promising one that marks the search as incomplete.
                within_limit = n_prior + is_promising <= self._search.partners
                if within_limit.any():
                    yield self._rows(
                        probes[probe_idx[within_limit]], candidates[within_limit]
                    )
            n_scanned, stride = n_scanned + stride, 2 * stride
            active = active[
                (lengths[active] > n_scanned)
                & (n_promising[active] <= self._search.partners)
            ]
        incomplete = probes[
            (n_promising > self._search.partners) | (self._role[probes] & _PARTIAL > 0)
        ]
        yield self._rows(incomplete, incomplete)

    def _stretches(
        self, probes: np.ndarray, indexed: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of the range of each list that passes the length filter.

        The later a token appears in the probe's prefix, the smaller a matching set has to be.
        """
        threshold = self._search.threshold
        size = self._size[probes]
        max_overlap = size - np.maximum(
            self._place[probes] - _extra_prefix_tokens(size, threshold), 0
        )
        sorted_keys = self._by_size[indexed]
        base_keys = self._by_size[probes] - size
        starts = np.searchsorted(sorted_keys, base_keys + threshold.least_size(size))
        ends = np.searchsorted(
            sorted_keys, base_keys + threshold.greatest_size(size, max_overlap) + 1
        )
        return starts, np.maximum(ends - starts, 0)

    def _passing(self, probes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        """Return the indices of pairs that pass the bitmap and positional filters.

        Only pairs whose candidate line precedes the probe line are included.
        """
        threshold = self._search.threshold
        hamming_distance = np.bitwise_count(self._low[probes] ^ self._low[candidates])
        hamming_distance += np.bitwise_count(
            self._high[probes] ^ self._high[candidates]
        )
        total_sizes = self._size[probes] + self._size[candidates]
        bitmap_passed = np.flatnonzero(
            threshold.is_met((total_sizes - hamming_distance) >> 1, total_sizes)
        )
        probes = probes[bitmap_passed]
        candidates = candidates[bitmap_passed]
        min_remaining = threshold.least_overlap(
            total_sizes[bitmap_passed]
        ) - self._spare(probes, candidates)
        passes_positional = (
            self._size[probes] - self._place[probes] >= min_remaining
        ) & (self._size[candidates] - self._place[candidates] >= min_remaining)
        is_earlier = np.where(
            self._doc_id[candidates] == self._doc_id[probes],
            self._line_no[candidates] < self._line_no[probes],
            self._doc_id[candidates] < self._doc_id[probes],
        )
        return bitmap_passed[passes_positional & is_earlier]

    def _is_promising(self, probes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        differences = (self._sketch[probes] ^ self._sketch[candidates]).view(np.uint8)
        return np.count_nonzero(differences.reshape(-1, 4), axis=1) <= 1

    def _spare(self, probes: np.ndarray, candidates: np.ndarray) -> np.ndarray:
        min_sizes = np.minimum(self._size[probes], self._size[candidates])
        return _extra_prefix_tokens(min_sizes, self._search.threshold)

    def _rows(self, probes: np.ndarray, candidates: np.ndarray) -> pa.RecordBatch:
        min_shared_tokens = np.where(
            probes == candidates, 0, 1 + self._spare(probes, candidates)
        )
        return pa.record_batch(
            {
                "doc_id": self._doc_id[probes],
                "line_no": self._line_no[probes],
                "other_id": self._doc_id[candidates],
                "other_no": self._line_no[candidates],
                "needed": min_shared_tokens.astype(np.int32),
            }
        )
