"""Byte-level model using online logistic context mixing (Mahoney, 2005), vectorized across texts.

Each byte is encoded as binary decisions along a Huffman tree conditioned on the previous byte. For
each decision, five predictors look up corpus counts for their context: the previous one, two and
four bytes, the current word prefix, and that prefix combined with the previous word. The prediction
is a weighted sum of their log-odds, with the weight set gated by how much evidence the longer
contexts have. An adaptive map then refines it, indexed by its log-odds or, for a decision unseen in
the corpus, by its node. The weights and map are updated online and reset for each text.

An event is a (context, byte) pair packed into 63 bits: a 47-bit context hash, the previous byte and
the current byte. Every distinct event has its own count, so the model grows with the corpus. Texts
are counted in sections, and each section is then scored with only the table cells for its own
events. Events common to many sections are looked up once and shared.

The initial weights and map are fitted on every decision in the corpus, using leave-one-out counts.
Mixer inputs are quantized and deduplicated, so fitting needs only the frequency of each distinct
input.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from copy import copy
from itertools import batched, pairwise, starmap
from typing import NamedTuple

import numpy as np
import pandas as pd

from ebbroute.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    combine_hashes,
    sizes_to_compact_offsets,
    downcast_unsigned,
    iter_slices_by_size,
    concat_ranges,
    release_memory,
    find_run_offsets,
    texts_to_bytes,
)

EVENT_BITS = 63

_NUM_PREDICTORS = 5
_HASH_MASK = np.uint64((1 << EVENT_BITS) - (1 << 16))
_HASH_FACTOR = np.uint64(0x4F1BBCDCBFA53E0B)
_SALTS = combine_hashes(np.arange(_NUM_PREDICTORS, dtype=np.uint64), 2)
_NUM_NODES = 256
# Storing an event as common takes about as much space as its counts in two lookup results.
_MIN_SHARED_COUNT = 3

# A table cell holds fixed-point log-odds. Its two lowest bits store how many of these thresholds
# the observation count reaches.
_EVIDENCE_THRESHOLDS = (1, 4, 32)
_CELL_SCALE = 2048
_PRIOR_COUNT = 0.3
# Cells are precomputed for counts below this limit, which must be a power of two.
_SMALL_COUNT_LIMIT = 256

_NUM_GATES = 4**3
_ODDS_BUCKETS = _NODE_BUCKETS = 32
_NUM_BUCKETS = _ODDS_BUCKETS + _NODE_BUCKETS
_LEARNING_RATE = 0.4
_DAMPING = 300

# A mixer input is packed into 32 bits: the gate, five bits per predictor for its quantized log-odds,
# and the outcome. Levels near zero match the log-odds of the lowest counts, which occur most often.
GATE_SHIFT = 26
_LEVEL_SHIFTS = np.arange(1, GATE_SHIFT, 5)[:, None]
_POSITIVE_LEVELS = np.array([0.57, 1, 1.47, 2.04, 2.5, 3.2, 4, 5, 6, 7.5, 9, 11, 14])
_LEVELS = np.concatenate([-_POSITIVE_LEVELS[::-1], [0], _POSITIVE_LEVELS])
# Sentinel in the first level field for a decision unseen in the corpus. The second holds its node.
_NOVEL = 31
_UNIFORM_PRIOR_STRENGTH = 10
_NEWTON_STEPS = 50

# The mixer is updated once per step. Long texts are split into segments to bound memory usage.
_STEP_BYTES = 128
_SEGMENT_BYTES = 1 << 19
_SECTION_BYTES = 5 << 20
_HASH_BATCH_BYTES = 1 << 15
_READ_BATCH_BYTES = 1 << 11
_EVENT_BATCH_SIZE = 4096

# A section or page has millions of events. Sort them in partitions to keep temporary arrays small.
_TALLY_HASH_RANGE_SIZE = (1 << EVENT_BITS) // 3 + 1
_EVENTS_RANKED_AT_ONCE = 1 << 18
_READS_PER_COUNT_BATCH = 128

# Segments are scored in parallel lanes. The lane, gate and outcome must fit in 15 bits together.
_MAX_LANES = 192


def _iter_sections(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
    """Yield batches of text segments as (bytes, offsets, text IDs, segment indices within texts).

    Segments are ordered by their index within the text, then by descending length.
    """
    num_segments = -(-np.diff(offsets) // _SEGMENT_BYTES)
    text_ids = np.repeat(np.arange(len(num_segments)), num_segments)
    segment_idx = concat_ranges(0, num_segments)
    starts = offsets[text_ids] + segment_idx * _SEGMENT_BYTES
    sizes = np.minimum(offsets[text_ids + 1] - starts, _SEGMENT_BYTES)
    order = np.lexsort((-sizes, segment_idx))
    for batch in iter_slices_by_size(sizes[order], _SECTION_BYTES):
        selected = order[batch]
        segments = [
            data[start : start + size]
            for start, size in zip(starts[selected], sizes[selected])
        ]
        yield np.concatenate(segments), sizes_to_offsets(sizes[selected]), text_ids[
            selected
        ], segment_idx[selected]


def byte_pairs(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Encode each byte as `256 * previous + current`, assuming a space before each text."""
    prev_bytes = np.append(np.uint16(0), data)
    prev_bytes[offsets] = ord(" ")
    return prev_bytes[:-1] << 8 | data


def _huffman_paths(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a Huffman tree per row of counts and return leaf depths, path nodes and branches."""
    num_trees, num_leaves = counts.shape
    weight = counts + 1.0
    subtree = np.tile(np.arange(num_leaves, dtype=np.uint8), (num_trees, 1))
    rows, steps = np.arange(num_trees), []
    for node in reversed(range(num_leaves - 1)):
        smallest = weight.argmin(axis=1)
        min_weight, weight[rows, smallest] = weight[rows, smallest], np.inf
        next_smallest = weight.argmin(axis=1)
        weight[rows, next_smallest] += min_weight
        child_leaves = [
            np.flatnonzero(subtree == child[:, None])
            for child in (smallest, next_smallest)
        ]
        subtree.flat[child_leaves[0]] = next_smallest[child_leaves[0] // num_leaves]
        steps += [
            (leaves * num_leaves + node) * 2 + branch
            for branch, leaves in enumerate(child_leaves)
        ]
    leaf, node, branch = np.unravel_index(
        np.sort(np.concatenate(steps)), (counts.size, num_leaves, 2)
    )
    return np.bincount(leaf), node.astype(np.uint8), branch.astype(np.int8)


def _preceding_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the four bytes preceding each byte, zero-padded at the start of each text."""
    padded = np.concatenate([np.zeros(4, np.uint8), data])
    preceding = np.ndarray(len(data), "<u4", padded, strides=(1,)).copy()
    prefix_lengths = np.minimum(np.diff(offsets), 4)
    masks = np.array([0, 0xFF000000, 0xFFFF0000, 0xFFFFFF00], np.uint32)
    preceding[concat_ranges(offsets[:-1], prefix_lengths)] &= masks[
        concat_ranges(0, prefix_lengths)
    ]
    return preceding


def _word_bounds(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the word offsets for all texts. Each word includes its trailing space."""
    is_word_start = np.append(True, data == ord(" "))
    is_word_start[offsets] = True
    return np.flatnonzero(is_word_start)


def _word_hashes(
    data: np.ndarray, word_offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the word prefix before each byte and the hash of each complete word."""
    lengths = np.diff(word_offsets)
    factors = combine_hashes(np.arange(lengths.max(), dtype=np.uint64), 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    word_starts = np.repeat(word_offsets[:-1], lengths)
    terms = factors.take(np.arange(len(data)) - word_starts)
    terms *= data + np.uint16(1)
    terms.cumsum(out=sums[1:])
    return sums[:-1] - sums.take(word_starts), np.diff(sums[word_offsets])


def _contexts(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return each byte's four preceding bytes, word prefix hash and (previous word, prefix) hash."""
    word_offsets = _word_bounds(data, offsets)
    prefix_hashes, word_hashes = _word_hashes(data, word_offsets)
    prev_hashes = np.roll(word_hashes, 1)
    prev_hashes[np.searchsorted(word_offsets, offsets[:-1])] = 0
    return [
        _preceding_bytes(data, offsets),
        prefix_hashes,
        prefix_hashes
        + np.repeat(combine_hashes(prev_hashes, 0), np.diff(word_offsets)),
    ]


def _short_contexts(preceding: np.ndarray) -> list[np.ndarray]:
    """Extract the order-1, order-2 and order-4 contexts from the four preceding bytes."""
    return [preceding >> 24, preceding >> 16, preceding]


def _iter_row_batches(data: np.ndarray, offsets: np.ndarray) -> Iterator[tuple]:
    """Yield the byte slice, (data, offsets) and `byte_pairs` for each batch of rows."""
    for rows in iter_slices_by_size(np.diff(offsets), _HASH_BATCH_BYTES):
        byte_slice = slice(offsets[rows.start], offsets[rows.stop])
        batch = data[byte_slice], offsets[rows.start : rows.stop + 1] - byte_slice.start
        yield byte_slice, batch, byte_pairs(*batch).astype(np.uint64)


def _hash_contexts(contexts: np.ndarray, salt: np.uint64) -> np.ndarray:
    """Hash each context into the context bits of an event."""
    # A context is either a few bytes or already a hash, so one multiplication distributes it evenly.
    hashes = np.multiply(contexts, _HASH_FACTOR, dtype=np.uint64)
    hashes += salt
    hashes &= _HASH_MASK
    return hashes


def rank_events(events: np.ndarray) -> np.ndarray:
    """Return the sorted distinct events and overwrite `events` with their zero-based dense ranks."""
    if len(events) <= _EVENTS_RANKED_AT_ONCE:
        return _rank_event_partition(events)
    min_event = int(events.min())
    num_partitions = len(events) // _EVENTS_RANKED_AT_ONCE + 1
    width = (int(events.max()) - min_event) // num_partitions + 1
    chunks = np.array_split(events, num_partitions)
    partition_ids = np.concatenate(
        [downcast_unsigned((chunk - min_event) // width) for chunk in chunks]
    )
    distinct, offset = np.empty_like(events), 0
    for partition_id in range(num_partitions):
        indices = np.flatnonzero(partition_ids == partition_id)
        partition_events = _rank_event_partition(ranks := events.take(indices))
        events[indices], distinct[offset : offset + len(partition_events)] = (
            ranks + offset,
            partition_events,
        )
        offset += len(partition_events)
    return distinct[:offset]


def _rank_event_partition(events: np.ndarray) -> np.ndarray:
    """Rank events like `rank_events`, in one sort that needs several times the input's memory.

    Sorting values is several times faster than argsort. Each event is therefore sorted with its
    index in place of its middle bits, and the few that end up out of order are re-sorted.
    """
    index_bits = len(events).bit_length()
    span = 256 << index_bits
    order = events & 255
    order <<= index_bits
    order |= events & -span
    order |= np.arange(len(events))
    order.sort()
    order &= (1 << index_bits) - 1
    ordered = events.take(order)

    prefixes = np.unique(ordered[1:][ordered[1:] < ordered[:-1]] & -span)
    starts = ordered.searchsorted(prefixes)
    unsorted_idx = concat_ranges(
        starts, ordered.searchsorted(prefixes | span - 1, "right") - starts
    )
    sorted_idx = unsorted_idx.take(ordered.take(unsorted_idx).argsort())
    order[unsorted_idx], ordered[unsorted_idx] = order.take(sorted_idx), ordered.take(
        sorted_idx
    )

    is_new = np.ones(len(events), bool)
    np.not_equal(ordered[1:], ordered[:-1], out=is_new[1:])
    distinct = ordered[is_new]
    ordered[:1], ordered[1:] = 0, is_new[1:]
    events[order] = ordered.cumsum(out=ordered)
    return distinct


class Tally(NamedTuple):
    """Sorted distinct events and their occurrence counts, which may be zero."""

    events: np.ndarray
    times: np.ndarray


def tally_events(
    data: np.ndarray,
    offsets: np.ndarray,
    text_mask: np.ndarray,
    hash_range: range = range(1 << EVENT_BITS),
) -> Iterator[Tally]:
    """Yield each section's events in `hash_range`, counted over the texts in `text_mask`."""
    for section_data, section_offsets, text_ids, _ in _iter_sections(data, offsets):
        byte_mask = text_mask[text_ids].repeat(np.diff(section_offsets))
        boundaries = (
            hash_range.start,
            *hash_range[::_TALLY_HASH_RANGE_SIZE][1:],
            hash_range.stop,
        )
        partitions = (
            _tally_section(section_data, section_offsets, byte_mask, range(*bounds))
            for bounds in pairwise(boundaries)
        )
        yield Tally(*map(np.concatenate, zip(*partitions)))


def _tally_section(
    data: np.ndarray, offsets: np.ndarray, byte_mask: np.ndarray, hash_range: range
) -> Tally:
    """Return the events in `hash_range`, counted over the bytes in `byte_mask`."""
    flagged_events = np.empty(_NUM_PREDICTORS * len(data), np.uint64)
    write_pos = 0
    for byte_slice, batch, pairs in _iter_row_batches(data, offsets):
        preceding, *word_contexts = _contexts(*batch)
        low_bits = pairs << 1 | byte_mask[byte_slice]
        for hashes in map(
            _hash_contexts, [*_short_contexts(preceding), *word_contexts], _SALTS
        ):
            selected = np.flatnonzero(
                (hashes >= hash_range.start) & (hashes < hash_range.stop)
            )
            out_slice = slice(write_pos, write_pos + len(selected))
            np.bitwise_or(
                hashes.take(selected) << 1,
                low_bits.take(selected),
                out=flagged_events[out_slice],
            )
            write_pos += len(selected)
    flagged_events[:write_pos].sort()
    runs = find_run_offsets(flagged_events[:write_pos])
    flagged_events = flagged_events.take(runs[:-1])
    # The lowest bit flags counted occurrences, so their run sorts after the event's uncounted run.
    last_runs = find_run_offsets(flagged_events >> 1)[1:] - 1
    flagged_events = flagged_events.take(last_runs)
    return Tally(
        flagged_events >> 1,
        (flagged_events & 1) * np.diff(runs).take(last_runs).view(np.uint64),
    )


def _factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode `values`, returning int32 codes and the distinct values."""
    codes, distinct = pd.factorize(values, size_hint=_EVENT_BATCH_SIZE)
    return codes.astype(np.int32), distinct


def _byte_ngrams(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the 5-gram ending at each byte, which determines its three short-context events."""
    ngrams = np.empty(len(data), np.uint64)
    for byte_slice, batch, pairs in _iter_row_batches(data, offsets):
        ngrams[byte_slice] = _preceding_bytes(*batch).astype(np.uint64) << 16 | pairs
    return ngrams


class _SectionVocabulary:
    """Dictionary encoding of a section's words and phrases (word bigrams).

    These determine the events of the two long contexts, so repeats need not be listed again.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        word_offsets = _word_bounds(data, offsets)
        encoded = to_binary_array(data, word_offsets).dictionary_encode()
        self._spelling = texts_to_bytes(encoded.dictionary)
        self._lengths = np.diff(self._spelling[1])
        self._words = encoded.indices.to_numpy()
        # Previous-word IDs start at 1, reserving 0 for the start of a text.
        prev_word_ids = np.roll(self._words, 1) + np.int64(1)
        prev_word_ids[np.searchsorted(word_offsets, offsets[:-1])] = 0
        self._phrases, bigrams = _factorize(prev_word_ids << 32 | self._words)
        self._before = downcast_unsigned(bigrams >> 32)
        self._last = downcast_unsigned(bigrams & 0xFFFFFFFF)
        self._bounds = sizes_to_compact_offsets(
            np.append(self._lengths, self._lengths.take(self._last))
        )
        self.size = int(self._bounds[-1])

    def list_events(self, out: np.ndarray) -> None:
        """Write `size` events to `out`: one per byte of each word, then of each phrase's last word."""
        prefix_hashes = out[: len(self._spelling[0])]
        word_hashes = [np.zeros(1, np.uint64)]
        for byte_idx, batch, _ in _iter_row_batches(*self._spelling):
            prefix_hashes[byte_idx], hashes = _word_hashes(*batch)
            word_hashes.append(hashes)
        prev_hashes = combine_hashes(np.concatenate(word_hashes), 0)
        pairs = byte_pairs(*self._spelling)
        lengths = self._lengths.take(self._last)
        offsets = self._bounds[len(self._lengths) :]
        for rows in iter_slices_by_size(lengths, _HASH_BATCH_BYTES):
            byte_idx = concat_ranges(self._bounds.take(self._last[rows]), lengths[rows])
            contexts = prefix_hashes.take(byte_idx) + prev_hashes.take(
                self._before[rows]
            ).repeat(lengths[rows])
            out[offsets[rows.start] : offsets[rows.stop]] = _hash_contexts(
                contexts, _SALTS[-1]
            ) | pairs.take(byte_idx)
        for byte_idx, _, batch_pairs in _iter_row_batches(*self._spelling):
            prefix_hashes[byte_idx] = (
                _hash_contexts(prefix_hashes[byte_idx], _SALTS[-2]) | batch_pairs
            )

    def by_byte(self, values: np.ndarray) -> np.ndarray:
        """Expand values aligned with `list_events` to the two long-context events of each byte."""
        lengths = self._lengths.take(self._words)
        expanded = np.empty((2, lengths.sum()), values.dtype)
        write_pos = 0
        for batch in iter_slices_by_size(lengths, _HASH_BATCH_BYTES):
            vocab_ids = self._words[batch], self._phrases[batch] + len(self._lengths)
            indices = np.stack(
                [
                    concat_ranges(self._bounds.take(rows), lengths[batch])
                    for rows in vocab_ids
                ]
            )
            expanded[:, write_pos : write_pos + indices.shape[1]] = values.take(indices)
            write_pos += indices.shape[1]
        return expanded


def _intersect_indices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each array's indices of the shared events. Both must be sorted and deduplicated."""
    positions = left.searchsorted(right)
    matches = np.flatnonzero(left.take(positions, mode="clip") == right)
    return positions.take(matches), matches


def split_common(tallies: Sequence[Tally], max_common: int) -> list[Tally]:
    """Split up to `max_common` of the most widely shared events into a final, aggregated tally."""
    events = np.concatenate([section.events for section in tallies])
    events.sort()
    shifted = events[_MIN_SHARED_COUNT - 1 :]
    events, excess_counts = np.unique(
        shifted[shifted == events[: len(shifted)]], return_counts=True
    )
    del shifted
    events = np.sort(events[np.argsort(-excess_counts, kind="stable")[:max_common]])
    common = Tally(events, np.zeros(len(events), np.uint64))
    remaining = []
    for tally in tallies:
        tally_idx, common_idx = _intersect_indices(tally.events, events)
        common.times[common_idx] += tally.times[tally_idx].astype(np.uint64)
        remaining.append(Tally(*(np.delete(column, tally_idx) for column in tally)))
    return [*remaining, common]


def table_cells(counts: np.ndarray) -> np.ndarray:
    """Compute table cells from interleaved counts of zero and one outcomes."""
    zeros, ones = counts[0::2], counts[1::2]
    log_odds = np.log((ones + _PRIOR_COUNT) / (zeros + _PRIOR_COUNT)).clip(-15, 15)
    total = zeros + ones
    evidence = sum(
        (total >= threshold).view(np.int8) for threshold in _EVIDENCE_THRESHOLDS
    )
    return 4 * np.rint(log_odds * (_CELL_SCALE / 4)).astype(np.int16) + evidence


def _build_small_count_cells() -> np.ndarray:
    """Precompute cells for small counts, indexed by taken count, untaken count and outcome."""
    taken, untaken = np.indices((_SMALL_COUNT_LIMIT, _SMALL_COUNT_LIMIT))
    return table_cells(np.stack([taken, untaken, untaken, taken], axis=-1).ravel())


_SMALL_COUNT_CELLS = _build_small_count_cells()


def _decision_cells(
    taken: np.ndarray, untaken: np.ndarray, outcome: np.ndarray
) -> np.ndarray:
    """Compute table cells from the counts of each decision's taken and untaken branches."""
    cells = _SMALL_COUNT_CELLS.take(
        (taken * _SMALL_COUNT_LIMIT | untaken) << 1 | outcome, mode="clip"
    )
    large_idx = np.flatnonzero((taken | untaken) >= _SMALL_COUNT_LIMIT)
    counts = np.empty(2 * len(large_idx))
    branch = 2 * np.arange(len(large_idx)) + outcome.take(large_idx)
    counts[branch], counts[branch ^ 1] = taken.take(large_idx), untaken.take(large_idx)
    cells[large_idx] = table_cells(counts)
    return cells


# Lookup results for a section: a single array, or an iterable of lazily decoded pages.
Counts = np.ndarray | Iterable[np.ndarray]


class CellOffsets(NamedTuple):
    """Offset of each byte's first cell in the section's table, per predictor.

    The three `short` contexts have one column per distinct byte n-gram, indexed by `ending`. The
    two `long` contexts have one column per byte.
    """

    ending: np.ndarray
    short: np.ndarray
    long: np.ndarray

    def of(self, at: np.ndarray) -> np.ndarray:
        """Return each predictor's first cell offset for the byte positions `at`."""
        short = self.short.take(self.ending.take(at), axis=1)
        return np.concatenate([short, self.long.take(at, axis=1)], dtype=np.int64)


class DecisionBatch(NamedTuple):
    """The byte index, tree node, outcome and five predictor cells of each decision in a batch."""

    byte: np.ndarray
    node: np.ndarray
    outcome: np.ndarray
    cells: np.ndarray


class _SharedContextDecisions(NamedTuple):
    """Decisions of events that share a context with another event.

    Each decision has an event index, the number of decisions that follow it in that event, an
    outcome, and the index of the last decision with the same node and context.
    """

    event: np.ndarray
    following: np.ndarray
    outcome: np.ndarray
    last: np.ndarray

    def untold(self) -> np.ndarray:
        """Return the indices of decisions whose node a lookup result stores with a later event."""
        return np.flatnonzero(self.last != np.arange(len(self.last), dtype=np.int32))


def _lookup_result_sizes(
    depths: np.ndarray, omitted_node_events: np.ndarray
) -> np.ndarray:
    """Return each event's result size: one count per stored node, plus its own if it has any."""
    num_stored = depths - np.bincount(omitted_node_events, minlength=len(depths))
    return num_stored + (num_stored > 0)


class Predictors:
    """Maps bytes to Huffman decisions, and decisions to a table cell for each context."""

    def __init__(self, pair_counts: np.ndarray):
        self._depths, self._nodes, self._outcomes = _huffman_paths(
            pair_counts.reshape(256, 256)
        )
        self._path_starts = sizes_to_offsets(self._depths)
        self._common_events = np.empty(0, np.int64)
        self._common_cells = np.empty((2, 0), np.int16)

    def common_cells(self, events: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Compute regular and leave-one-out cells for sorted events from their looked-up `counts`."""
        variants = (
            self._cells(events, counts, leave_out) for leave_out in (False, True)
        )
        return np.stack(
            [np.concatenate([np.empty(0, np.int16), *cells]) for cells in variants]
        )

    def with_common(self, events: np.ndarray, cells: np.ndarray) -> Predictors:
        """Return a copy that caches the `common_cells` of `events` and needs no counts for them."""
        predictors = copy(self)
        predictors._common_events, predictors._common_cells = events, cells
        return predictors

    def decisions(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expand `byte_pairs` into decisions, returning each one's byte index, node and outcome."""
        depths = self._depths.take(pairs)
        starts = sizes_to_offsets(depths)
        byte_idx = np.zeros(starts[-1], np.int64)
        byte_idx[starts[1:-1]] = 1
        path_idx = (self._path_starts.take(pairs) - starts[:-1]).take(
            byte_idx.cumsum(out=byte_idx)
        )
        path_idx += np.arange(len(path_idx))
        return (
            byte_idx,
            self._nodes.take(path_idx).astype(np.int64),
            self._outcomes.take(path_idx),
        )

    def look_up(self, tallies: Sequence[Tally]) -> Iterator[np.ndarray]:
        """Aggregate all tallies, then yield for each one the node counts along its events' paths.

        Each node is stored once, with the last event that visits it, as the count of the branch
        that event does not take. The event's own count follows its node counts.
        """
        ranks = np.concatenate([tally.events for tally in tallies]).view(np.int64)
        events = rank_events(ranks)
        ranks = np.split(
            downcast_unsigned(ranks),
            np.cumsum([len(section.events) for section in tallies])[:-1],
        )
        total = sum(int(tally.times.sum()) for tally in tallies)
        event_counts = np.zeros(len(events), np.min_scalar_type(total))
        for section, tally in zip(ranks, tallies):
            event_counts[section] += tally.times.astype(event_counts.dtype)
        ends = sizes_to_compact_offsets(self._narrow_depths(events) + 1)[1:]
        counts = np.zeros(ends[-1], event_counts.dtype)
        for batch, (event_idx, following, outcome, last) in self._walk(events):
            counts[ends[batch] - 1] = event_counts[batch]
            branch = 2 * last + outcome
            taken = np.bincount(
                branch, event_counts[batch].take(event_idx), 2 * len(branch)
            )
            counts[(ends[batch] - 2).take(event_idx) - following] = taken.take(
                branch ^ 1
            )
        for section in ranks:
            query_events = events.take(section)
            results = [counts[:0]]
            for batch, shared in self._walk(query_events):
                sizes = _lookup_result_sizes(
                    self._depths_of(query_events[batch]), shared.event[shared.untold()]
                )
                results.append(
                    counts.take(concat_ranges(ends.take(section[batch]) - sizes, sizes))
                )
            yield np.concatenate(results, dtype=np.int64)

    def table(
        self,
        counts: Counts,
        data: np.ndarray,
        offsets: np.ndarray,
        leave_out: bool = False,
    ) -> tuple[np.ndarray, CellOffsets]:
        """Build a section's cell table and per-byte cell offsets from its looked-up `counts`.

        `counts` excludes the common events. With `leave_out`, each decision's cell is computed
        with one of its occurrences removed from the corpus.
        """
        ngram_ids, ngrams = _factorize(_byte_ngrams(data, offsets))
        vocabulary = _SectionVocabulary(data, offsets)
        num_short = 3 * len(ngrams)
        # The largest arrays do not reuse freed memory, so release it first to limit peak usage.
        release_memory()
        all_events = np.empty(num_short + vocabulary.size, np.uint64)
        for row, hashes in enumerate(
            map(_hash_contexts, _short_contexts(ngrams >> 16), _SALTS)
        ):
            all_events[:num_short].reshape(3, -1)[row] = hashes | ngrams & 0xFFFF
        del ngrams, hashes
        vocabulary.list_events(all_events[num_short:])
        events = rank_events(all_events.view(np.int64))
        all_events = downcast_unsigned(all_events)
        events, starts = self._lay_out(events)
        size, starts = starts[-1], starts[all_events]
        del all_events
        table = np.empty(size, np.int16)
        write_pos = self._common_cells.shape[1]
        table[:write_pos] = self._common_cells[int(leave_out)]
        for cells in self._cells(events, counts, leave_out):
            table[write_pos : write_pos + len(cells)] = cells
            write_pos += len(cells)
        del events
        release_memory()
        short = starts[:num_short].reshape(3, -1).copy()
        return table, CellOffsets(
            ngram_ids, short, vocabulary.by_byte(starts[num_short:])
        )

    def read(
        self,
        table: np.ndarray,
        cell_offsets: CellOffsets,
        pairs: np.ndarray,
        at: np.ndarray,
    ) -> DecisionBatch:
        """Return the decisions for the byte positions `at`, with their cells from `table`."""
        pairs = pairs.take(at).astype(np.int64)
        byte_idx, node, outcome = self.decisions(pairs)
        starts = sizes_to_offsets(self._depths.take(pairs))[:-1]
        cell_idx = (cell_offsets.of(at) - starts).take(byte_idx, axis=1)
        cell_idx += np.arange(len(byte_idx))
        return DecisionBatch(byte_idx, node, outcome, table.take(cell_idx))

    def _depths_of(self, events: np.ndarray) -> np.ndarray:
        return self._depths.take(events.astype(np.uint16))

    def _narrow_depths(self, events: np.ndarray) -> np.ndarray:
        """Return depths as int16: slower than `_depths_of`, but compact for millions of events."""
        return self._depths.astype(np.int16)[events.astype(np.uint16)]

    def _lay_out(self, events: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Given sorted events, return the non-common ones and every event's first cell offset.

        A table stores the cells of all common events first, followed by the rest.
        """
        event_idx, common_idx = _intersect_indices(events, self._common_events)
        common_starts = sizes_to_compact_offsets(
            self._narrow_depths(self._common_events)
        )
        depths = self._narrow_depths(events)
        depths[event_idx] = 0
        starts = sizes_to_compact_offsets(depths, int(common_starts[-1]))
        starts[event_idx] = common_starts.take(common_idx)
        del common_idx, common_starts, depths
        return np.delete(events, event_idx), starts

    def _walk(
        self, events: np.ndarray
    ) -> Iterator[tuple[slice, _SharedContextDecisions]]:
        """Yield context-aligned slices of sorted events, with their shared-context decisions.

        Most contexts have a single event, which shares no nodes and so needs no tree traversal.
        """
        starts = np.unique(events.searchsorted(events[::_EVENT_BATCH_SIZE] >> 8 << 8))
        last = np.empty(_EVENT_BATCH_SIZE * _NUM_NODES, np.int32)
        for batch in starmap(slice, pairwise([*starts, len(events)])):
            context_offsets = find_run_offsets(events[batch] >> 8)
            sizes = np.diff(context_offsets)
            shared_contexts = np.flatnonzero(sizes > 1)
            shared_idx = concat_ranges(
                context_offsets.take(shared_contexts), sizes.take(shared_contexts)
            )
            pairs = events[batch].take(shared_idx) & 0xFFFF
            event_idx, node, outcome = self.decisions(pairs)
            node += (
                (np.arange(len(shared_contexts)) * _NUM_NODES)
                .repeat(sizes.take(shared_contexts))
                .take(event_idx)
            )
            last[node] = np.arange(len(node), dtype=np.int32)
            following = (self._depths.take(pairs).cumsum() - 1).take(
                event_idx
            ) - np.arange(len(event_idx))
            yield batch, _SharedContextDecisions(
                shared_idx.take(event_idx), following, outcome, last.take(node)
            )

    def _cells(
        self, events: np.ndarray, counts: Counts, leave_out: bool
    ) -> Iterator[np.ndarray]:
        """Yield batches of decision cells for sorted events, decoded from their `look_up` results."""
        pages = iter([counts] if isinstance(counts, np.ndarray) else counts)
        buffer = np.empty(0, np.uint8)
        for batch, shared in self._walk(events):
            event_idx, _, outcome = self.decisions(events[batch] & 0xFFFF)
            depths = self._depths_of(events[batch])
            omitted = shared.untold()
            ends = _lookup_result_sizes(depths, shared.event.take(omitted)).cumsum()
            while len(buffer) < ends[-1]:
                buffer = np.append(buffer, next(pages)) if len(buffer) else next(pages)
            batch_counts = buffer[: ends[-1]].astype(np.int64)
            buffer = buffer[ends[-1] :]
            path_ends = depths.cumsum()
            sums = batch_counts.cumsum()
            count_idx = (ends - 1 - path_ends).take(event_idx)
            count_idx += np.arange(len(event_idx))
            # The taken branch counts the event itself and all events that diverge at deeper nodes.
            taken, untaken = branch_counts = np.empty((2, len(event_idx)), np.int64)
            np.subtract(
                sums.take(ends - 1).take(event_idx),
                sums.take(count_idx, mode="clip"),
                out=taken,
            )
            batch_counts.take(count_idx, out=untaken, mode="clip")
            # An omitted decision reuses the stored one's counts, swapped if their outcomes differ.
            decision_idx = (path_ends - 1).take(shared.event) - shared.following
            omitted, stored = decision_idx.take(omitted), decision_idx.take(
                shared.last.take(omitted)
            )
            swap = (outcome.take(omitted) != outcome.take(stored)) * len(event_idx)
            taken[omitted] = branch_counts.take(stored + swap)
            untaken[omitted] = branch_counts.take(stored + len(event_idx) - swap)
            if leave_out:
                taken -= taken > 0
            yield _decision_cells(taken, untaken, outcome)


def _select_gates(cells: np.ndarray) -> np.ndarray:
    """Select each decision's gate from the evidence bits of the three longest contexts."""
    return (cells[2] & 3 | (cells[3] & 3) << 2 | (cells[4] & 3) << 4).astype(np.uint8)


class Mixer:
    """Online logistic mixer with independent gated weights and a refinement map for each lane."""

    def __init__(self, weights: np.ndarray, refinement: np.ndarray, lanes: int = 1):
        self.weights = np.tile(weights, lanes)
        self.refinement = np.tile(refinement, lanes)

    def state(self, lane: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the current weights and refinement map for one lane."""
        weights = self.weights.reshape(_NUM_PREDICTORS, -1, _NUM_GATES)
        return weights[:, lane], self.refinement.reshape(-1, _NUM_BUCKETS)[lane]

    def step(self, decisions: DecisionBatch, lane_offsets: np.ndarray) -> np.ndarray:
        """Predict the next bytes of each lane, then update the weights and refinement map.

        Returns each lane's log loss in nats. Decisions are first sorted into runs that share
        a weight set, so that each set is fetched and updated once.
        """
        byte_idx, node, outcome, cells = decisions
        sizes = np.diff(byte_idx.searchsorted(lane_offsets))
        evidence = _select_gates(cells)
        order = evidence.argsort(kind="stable")
        gate_offsets = np.arange(len(sizes), dtype=np.int16) * _NUM_GATES
        packed_keys = ((gate_offsets.repeat(sizes) + evidence) << 1 | outcome).take(
            order, mode="wrap"
        )
        gate, outcome = packed_keys >> 1, packed_keys & 1
        runs = find_run_offsets(gate)
        starts, lengths = runs[:-1], runs[1:] - runs[:-1]
        gate = gate.take(starts).astype(np.int64)
        lane = gate // _NUM_GATES

        weights = self.weights.take(gate, axis=1)
        inputs = cells.take(order, axis=1, mode="wrap").astype(np.float32)
        logits = np.einsum(
            "ij,ij->j", (weights / _CELL_SCALE).repeat(lengths, axis=1), inputs
        )
        logits.clip(-15.9, 15.9, out=logits)
        bucket = (logits + _ODDS_BUCKETS // 2).astype(np.int32)
        is_novel = inputs[0] == 0
        bucket[is_novel] = _ODDS_BUCKETS + node[order[is_novel]] % _NODE_BUCKETS
        bucket = (lane * _NUM_BUCKETS).repeat(lengths) + bucket
        logits += self.refinement.take(bucket, mode="wrap")
        sign = (2 * outcome - 1).astype(np.float32)
        inverse_prob = 1 + np.exp(-sign * logits)

        error = sign - sign / inverse_prob
        gradients = np.add.reduceat(
            np.multiply(inputs, error, out=inputs), starts, axis=1
        )
        rate = _LEARNING_RATE / _CELL_SCALE / (_DAMPING + lengths)
        self.weights[:, gate] = weights + rate.astype(np.float32) * gradients
        # Accumulate each bucket's error sum (real part) and count (imaginary part) in one pass.
        sums = np.zeros(len(self.refinement), np.complex64)
        np.add.at(sums, bucket, error + 1j)
        self.refinement += sums.real / (_DAMPING + sums.imag)
        return np.bincount(
            lane, np.add.reduceat(np.log(inverse_prob), starts), len(sizes)
        )


def count_mixer_inputs(
    predictors: Predictors,
    counts: Iterable[Counts],
    data: np.ndarray,
    offsets: np.ndarray,
    text_mask: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each section's distinct packed mixer inputs and frequencies for texts in `text_mask`."""
    all_cells = np.arange(1 << 16).astype(np.int16)
    levels = np.searchsorted((_LEVELS[1:] + _LEVELS[:-1]) / 2, all_cells / _CELL_SCALE)
    # Each cell is read many times, so quantize its log-odds up front.
    quantized_cells = (levels << 2 | all_cells & 3).astype(np.uint8)
    shifts = _LEVEL_SHIFTS.astype(np.uint32)

    def pack_inputs(decisions: DecisionBatch) -> np.ndarray:
        _, node, outcome, cells = decisions
        packed = np.bitwise_or.reduce((cells >> 2).astype(np.uint32) << shifts)
        packed |= _select_gates(cells).astype(np.uint32) << GATE_SHIFT
        novel_idx = np.flatnonzero(cells[0] & 3 == 0)
        packed[novel_idx] = (_NOVEL | node[novel_idx] % _NODE_BUCKETS << 5) << 1
        return packed | outcome.view(np.uint8)

    for (section_data, section_offsets, text_ids, _), section_counts in zip(
        _iter_sections(data, offsets), counts, strict=True
    ):
        table, cell_offsets = predictors.table(
            section_counts, section_data, section_offsets, leave_out=True
        )
        table = quantized_cells[table.view(np.uint16)]
        pairs, byte_mask = byte_pairs(section_data, section_offsets), text_mask[
            text_ids
        ].repeat(np.diff(section_offsets))
        read_indices = (
            start + np.flatnonzero(byte_mask[start : start + _READ_BATCH_BYTES])
            for start in range(0, len(section_data), _READ_BATCH_BYTES)
        )
        partial_counts = []
        for batch in batched(read_indices, _READS_PER_COUNT_BATCH):
            packed_inputs = [
                pack_inputs(predictors.read(table, cell_offsets, pairs, byte_idx))
                for byte_idx in batch
            ]
            partial_counts.append(
                np.unique(np.concatenate(packed_inputs), return_counts=True)
            )
        del table, cell_offsets, pairs
        packed_inputs, frequencies = map(np.concatenate, zip(*partial_counts))
        packed_inputs, inverse = np.unique(packed_inputs, return_inverse=True)
        yield packed_inputs.astype(np.int64), np.bincount(inverse, frequencies).astype(
            np.int64
        )


class GateFit(NamedTuple):
    """Fitted weights for one gate, with residuals and variances summed per refinement bucket."""

    gate: int
    weights: np.ndarray
    errors: np.ndarray
    variances: np.ndarray


def fit_gate(packed_inputs: np.ndarray, frequencies: np.ndarray) -> GateFit:
    """Fit a frequency-weighted logistic regression to one gate's inputs using Newton's method."""
    levels = packed_inputs >> _LEVEL_SHIFTS & 31
    outcome = packed_inputs & 1
    is_novel = levels[0] == _NOVEL
    inputs = np.where(is_novel, 0, _LEVELS.take(levels, mode="clip"))
    weights = uniform = np.full(_NUM_PREDICTORS, 1 / _NUM_PREDICTORS)

    def compute_loss(candidate: np.ndarray) -> float:
        nats = frequencies @ np.logaddexp(0, (1 - 2 * outcome) * (candidate @ inputs))
        return nats + _UNIFORM_PRIOR_STRENGTH / 2 * np.square(candidate - uniform).sum()

    for _ in range(_NEWTON_STEPS):
        logits = (weights @ inputs).clip(-15.9, 15.9)
        prob = 1 / (1 + np.exp(-logits))
        errors, variances = frequencies * (outcome - prob), frequencies * prob * (
            1 - prob
        )
        hessian = (inputs * variances) @ inputs.T + _UNIFORM_PRIOR_STRENGTH * np.eye(
            _NUM_PREDICTORS
        )
        step = np.linalg.solve(
            hessian, inputs @ errors - _UNIFORM_PRIOR_STRENGTH * (weights - uniform)
        )
        current_loss = compute_loss(weights)
        while (above_tolerance := np.abs(step).max() > 1e-4) and compute_loss(
            weights + step
        ) > current_loss:
            step /= 2
        if not above_tolerance:
            break
        weights = weights + step
    bucket = np.where(
        is_novel, _ODDS_BUCKETS + levels[1], (logits + _ODDS_BUCKETS // 2).astype(int)
    )
    sums = (np.bincount(bucket, values, _NUM_BUCKETS) for values in (errors, variances))
    return GateFit(int(packed_inputs[0] >> GATE_SHIFT), weights, *sums)


def fit_mixer(gate_fits: Iterable[GateFit]) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial mixer weights and refinement map. Unused gates get uniform weights."""
    weights = np.full((_NUM_PREDICTORS, _NUM_GATES), 1 / _NUM_PREDICTORS, np.float32)
    errors, variances = np.zeros((2, _NUM_BUCKETS))
    for fit in gate_fits:
        weights[:, fit.gate] = fit.weights
        errors += fit.errors
        variances += fit.variances
    # Take one Newton step, clipped because it overshoots where predictions were highly overconfident.
    return weights, (errors / (1 + variances)).clip(-1, 1).astype(np.float32)


def code_lengths(
    predictors: Predictors,
    counts: Iterable[Counts],
    initial_state: tuple,
    data: np.ndarray,
    offsets: np.ndarray,
) -> np.ndarray:
    """Return each text's code length in bits, starting a separate mixer from `initial_state`.

    `counts` holds the lookup result for each tally of these texts.
    """
    nats = np.zeros(len(offsets) - 1)
    remaining_bytes = np.diff(offsets)
    saved_states = {}
    for section, section_counts in zip(
        _iter_sections(data, offsets), counts, strict=True
    ):
        section_data, section_offsets, text_ids, segment_idx = section
        table, cell_offsets = predictors.table(
            section_counts, section_data, section_offsets
        )
        pairs = byte_pairs(section_data, section_offsets)
        for start, stop in pairwise(
            find_run_offsets(segment_idx, np.arange(len(segment_idx)) // _MAX_LANES)
        ):
            lane_text_ids, sizes = text_ids[start:stop], np.diff(
                section_offsets[start : stop + 1]
            )
            if segment_idx[start]:
                mixer = Mixer(
                    *map(np.hstack, zip(*map(saved_states.pop, lane_text_ids)))
                )
            else:
                mixer = Mixer(*initial_state, lanes=len(lane_text_ids))
            for step_offset in range(0, sizes[0], _STEP_BYTES):
                step_sizes = (sizes - step_offset).clip(0, _STEP_BYTES)
                byte_idx = concat_ranges(
                    section_offsets[start:stop] + step_offset, step_sizes
                )
                nats[lane_text_ids] += mixer.step(
                    predictors.read(table, cell_offsets, pairs, byte_idx),
                    sizes_to_offsets(step_sizes),
                )
            remaining_bytes[lane_text_ids] -= sizes
            saved_states |= {
                lane_text_ids[lane]: mixer.state(lane)
                for lane in np.flatnonzero(remaining_bytes[lane_text_ids])
            }
        del table, cell_offsets, pairs
    return nats / np.log(2)
