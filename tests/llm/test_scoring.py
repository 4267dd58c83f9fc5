"""Test the unigram baseline against naive counts and the context-mixing model's probabilities."""

import math
import mmap
import subprocess
import sys
import tracemalloc
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark import cloudpickle

from ebbroute.llm import mixing, scoring
from ebbroute.llm.arrays import (
    iter_chunks,
    pack,
    pack_counts,
    pack_tally,
    texts_to_bytes,
    unpack_counts,
    unpack_tally,
)
from ebbroute.llm.mixing import (
    GATE_SHIFT,
    Predictors,
    byte_pairs,
    code_lengths,
    count_mixer_inputs,
    fit_gate,
    fit_mixer,
    split_common,
    table_cells,
    tally_events,
)
from ebbroute.llm.queries import language_model_scores
from ebbroute.llm.scoring import score_documents
from ebbroute.workspace import BROADCAST_ROWS_CONF
from tests.comparing import assert_same_rows, as_tuples
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, table_rows


def unigram_rows(rows):
    docs = [
        (
            doc_id,
            doc_id is None or zlib.crc32(str(doc_id).encode()) % 10 == 0,
            [word.encode().lower() for word in brute_force.words(text)] + [None],
        )
        for doc_id, text in rows
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    total = counts.total()
    for doc_id, held_out, tokens in docs:
        probs = (
            (counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1))
            for token in tokens
        )
        n_in_vocab = sum(token in counts for token in tokens)
        yield doc_id, held_out, len(tokens), n_in_vocab, total, sum(
            map(math.log10, probs)
        )


def fit_predictors(train_texts):
    """Return fitted predictors and a function mapping texts to their counts, bytes and offsets."""
    data, offsets = texts_to_bytes(pa.array(train_texts))
    predictors = Predictors(np.bincount(byte_pairs(data, offsets), minlength=2**16))
    train_tallies = [*tally_events(data, offsets, np.ones(len(train_texts), bool))]

    def look_up_counts(texts):
        encoded = texts_to_bytes(pa.array(texts))
        tallies = [*train_tallies, *tally_events(*encoded, np.zeros(len(texts), bool))]
        return [*predictors.look_up(tallies)][len(train_tallies) :], *encoded

    return predictors, look_up_counts


@pytest.fixture(scope="module")
def bits_for():
    train_texts = [generate_text(seed, 400) for seed in range(60)]
    predictors, look_up_counts = fit_predictors(train_texts)
    ((inputs, frequencies),) = count_mixer_inputs(
        predictors, *look_up_counts(train_texts), np.ones(60, bool)
    )
    gate_masks = [
        inputs >> GATE_SHIFT == gate for gate in np.unique(inputs >> GATE_SHIFT)
    ]
    mixer = fit_mixer(fit_gate(inputs[mask], frequencies[mask]) for mask in gate_masks)

    def compute_bits(texts):
        counts, *encoded = look_up_counts(texts)
        return code_lengths(predictors, counts, mixer, *encoded)

    return compute_bits


def test_context_counts_match_brute_force():
    train_texts = [generate_text(seed, 150) for seed in range(8)] + ["x" * 70 + "abc"]
    test_text = generate_text(9, 150) + " " + "x" * 70 + "bac"
    predictors, look_up_counts = fit_predictors(train_texts)

    def iter_decisions(text):
        for i, byte in enumerate(text):
            prefix = text[:i]
            *_, prev_word, word = b"", *prefix.split(b" ")
            contexts = [
                *enumerate(
                    [prefix[-1:], prefix[-2:], prefix[-4:], word, (prev_word, word)]
                )
            ]
            _, *path = predictors.decisions(
                np.array([(prefix or b" ")[-1] << 8 | byte])
            )
            yield from (
                (c, node, outcome) for node, outcome in zip(*path) for c in contexts
            )

    counts = Counter(
        decision for text in train_texts for decision in iter_decisions(text.encode())
    )
    expected = [
        counts[c, node, bit]
        for c, node, _ in iter_decisions(test_text.encode())
        for bit in (0, 1)
    ]
    (lookup_result,), data, offsets = look_up_counts([test_text])
    (table, slots), pairs = predictors.table(lookup_result, data, offsets), byte_pairs(
        data, offsets
    )
    actual = predictors.read(table, slots, pairs, np.arange(len(data))).cells
    assert np.array_equal(actual.T.ravel(), table_cells(np.array(expected)))


def test_lookup_skips_tree_traversal_for_single_event_contexts(monkeypatch):
    predictors, look_up_counts = fit_predictors(["abcdefg"])
    traversed_pairs = set()
    original_decisions = predictors.decisions

    def record_pairs(pairs):
        traversed_pairs.update(int(pair).to_bytes(2) for pair in pairs)
        return original_decisions(pairs)

    monkeypatch.setattr(predictors, "decisions", record_pairs)
    look_up_counts(["abcdefh"])
    assert traversed_pairs == {b"fg", b"fh"}


@pytest.mark.parametrize("leave_out", [False, True])
@pytest.mark.parametrize("times", [(1, 255), (256, 2), (257, 70_000)])
def test_small_and_large_counts_give_exact_cells(times, leave_out):
    predictors, look_up_counts = fit_predictors(["a"] * times[0] + ["b"] * times[1])
    (lookup_result,), data, offsets = look_up_counts(["a", "b"])
    table, slots = predictors.table(lookup_result, data, offsets, leave_out)
    *path, cells = predictors.read(
        table, slots, byte_pairs(data, offsets), np.arange(2)
    )
    counts = Counter()
    for text_index, node, outcome in zip(*path):
        counts[node, outcome] += times[text_index]
    expected = [
        counts[node, bit] - (leave_out and bit == outcome)
        for _, node, outcome in zip(*path)
        for bit in (0, 1)
    ]
    assert (cells == table_cells(np.array(expected))).all()


@pytest.mark.parametrize("size", [0, 1, 5000])
def test_events_differing_only_in_middle_bits_get_distinct_ranks(size):
    high, middle, low = np.random.default_rng(0).integers(0, 8, (3, size))
    events = 2**63 - 1 - (high << 60 | middle << 8 | low)
    distinct, ranks = np.unique(events, return_inverse=True)
    assert np.array_equal(mixing.rank_events(events), distinct)
    assert np.array_equal(events, ranks)


@pytest.mark.parametrize("blocks", [7, 48, 250])
def test_block_waves_use_all_cores_without_increasing_wave_size(blocks):
    waves = scoring._plan_block_waves(blocks, cores=6)
    assert [block for wave in waves for block in wave] == [*range(blocks)]
    assert not any(len(wave) % 6 for wave in waves[:-1])
    assert max(map(len, waves)) <= max(map(len, scoring._plan_waves(blocks)))


def test_scores_are_unchanged_when_counts_span_multiple_pages(spark):
    docs = documents(spark, [(n, generate_text(n, 300)) for n in range(60)])
    expected = dict(as_tuples(score_documents(docs.coalesce(1))["doc_id", "score"]))
    actual = dict(
        as_tuples(
            score_documents(docs.repartition(3), table_bits=10)["doc_id", "score"]
        )
    )
    assert actual == pytest.approx(expected)


def test_waves_shuffle_disjoint_pages_without_changing_scores(spark, monkeypatch):
    docs = documents(
        spark, [(n, generate_text(n, 300)) for n in range(60)]
    ).repartition(4)
    wave_pages = []
    expected = as_tuples(score_documents(docs))
    original_look_up = scoring._look_up

    def record_pages(*args):
        lookup_df = original_look_up(*args)
        wave_pages.append({page for (page,) in as_tuples(lookup_df.select("page"))})
        return lookup_df

    monkeypatch.setattr(scoring, "_look_up", record_pages)
    monkeypatch.setattr(scoring, "_LEAST_PER_WAVE", 1)
    assert_same_rows(score_documents(docs, table_bits=12), expected)
    n_pages = len(set().union(*wave_pages))
    assert (
        sum(map(len, wave_pages)) == n_pages
        and max(map(len, wave_pages)) <= n_pages / 3
    )


def test_counts_shared_across_blocks_are_stored_once(spark, configured, monkeypatch):
    docs = documents(
        spark, [(n, generate_text(n, 300)) for n in range(120)]
    ).repartition(12)
    sizes = []
    original_look_up = scoring._look_up

    def record_size(*args):
        lookup_df = original_look_up(*args)
        sizes.append(lookup_df.toArrow().nbytes)
        return lookup_df

    monkeypatch.setattr(scoring, "_look_up", record_size)
    with configured({BROADCAST_ROWS_CONF: 0}):
        expected = as_tuples(score_documents(docs))
    assert_same_rows(score_documents(docs), expected)
    size_without_broadcast, size_with_broadcast = sizes
    assert size_with_broadcast < 0.75 * size_without_broadcast


@pytest.mark.parametrize("leave_out", [False, True])
@pytest.mark.parametrize("most", [0, 100, 10**6])
def test_splitting_common_events_preserves_cells(most, leave_out):
    texts = [generate_text(seed, 150) for seed in (0, 0, 0, 1, 2, 3)]
    predictors, _ = fit_predictors(texts)
    sections = [texts_to_bytes(pa.array([text])) for text in texts]
    tallies = [
        next(tally_events(*section, np.array([n != 4])))
        for n, section in enumerate(sections)
    ]
    sections_per_event = Counter(event for tally in tallies for event in tally.events)

    *remaining, common = split_common(tallies, most)
    top_counts = [
        count for _, count in sections_per_event.most_common(most) if count >= 3
    ]
    assert (
        sorted(map(sections_per_event.get, common.events), reverse=True) == top_counts
    )

    *lookup_results, common_counts = predictors.look_up([*remaining, common])
    events = common.events.view(np.int64)
    preloaded = predictors.with_common(
        events, predictors.common_cells(events, common_counts)
    )
    for section, split_counts, full_counts in zip(
        sections, lookup_results, predictors.look_up(tallies), strict=True
    ):
        read_args = byte_pairs(*section), np.arange(len(section[0]))
        actual = preloaded.read(
            *preloaded.table(split_counts, *section, leave_out), *read_args
        )
        expected = predictors.read(
            *predictors.table(full_counts, *section, leave_out), *read_args
        )
        assert np.array_equal(actual.cells, expected.cells)


def test_model_outperforms_unigram_baseline_on_held_out_text(spark, medium_tables):
    scores = language_model_scores(spark, medium_tables)
    rows = table_rows(medium_tables, "documents", "doc_id", "text")
    assert_same_rows(scores.drop("score", "bits_per_byte"), unigram_rows(rows))
    model_score, base_score = (
        scores.filter("held_out").groupBy().sum("score", "base_score").first()
    )
    assert base_score < model_score < 0


@pytest.mark.parametrize("length", [0, 3, 200])
def test_next_byte_probabilities_sum_to_one(bits_for, length):
    prefix = generate_text(100, 60).encode()[:length]
    prefix_bits, *extended_bits = bits_for(
        [prefix, *(prefix + bytes([byte]) for byte in range(256))]
    )
    assert np.exp2(prefix_bits - np.array(extended_bits)).sum() == pytest.approx(
        1, abs=1e-3
    )


def test_model_adapts_within_but_not_across_texts(bits_for):
    unseen_pattern, prose = "qz9#", generate_text(101, 300)
    short_bits, long_bits, prose_bits, duplicate_bits = bits_for(
        [unseen_pattern * 32, unseen_pattern * 3200, prose, unseen_pattern * 32]
    )
    assert prose_bits / len(prose) < 2.5 < long_bits / 12_800 < 0.9 * short_bits / 128
    assert (
        short_bits
        == pytest.approx(duplicate_bits)
        == bits_for([unseen_pattern * 32])[0]
    )


def test_mixer_adaptation_persists_to_end_of_long_text(bits_for):
    prefix, suffix = "qz9#" * 2**17, "qz9#" * 32
    suffix_bits, prefix_bits, combined_bits = bits_for(
        [suffix, prefix, prefix + suffix]
    )
    assert 0 < combined_bits - prefix_bits < 0.9 * suffix_bits


def test_mixer_sample_covers_all_parts_of_long_texts():
    texts = [generate_text(seed, 9000) for seed in range(4)]
    predictors, look_up_counts = fit_predictors(texts)
    counts, data, offsets = look_up_counts([*texts, generate_text(4, 9000)])
    ((inputs, frequencies),) = count_mixer_inputs(
        predictors, counts, data, offsets, np.arange(5) < 4
    )
    *_, outcomes = predictors.decisions(
        byte_pairs(data, offsets)[: offsets[4]].astype(np.int64)
    )
    assert len(set(inputs)) == len(inputs)
    assert np.array_equal(np.bincount(inputs & 1, frequencies), np.bincount(outcomes))


def test_mixer_is_fitted_on_all_training_texts_regardless_of_id(spark, monkeypatch):
    train_ids = [n for n in range(3000) if zlib.crc32(str(n).encode()) % 10]
    texts = [generate_text(seed, 12) for seed in range(1200)]

    def score_held_out(doc_ids):
        docs = documents(
            spark, [*zip(doc_ids, texts), (None, generate_text(2000, 200))]
        )
        return score_documents(docs.repartition(3)).filter("held_out").first()["score"]

    expected = score_held_out(train_ids)
    monkeypatch.setattr(scoring, "_TALLIES_AT_ONCE", 2)
    assert score_held_out(reversed(train_ids)) == pytest.approx(expected)


def test_leave_one_out_excludes_decision_from_its_own_counts():
    predictors, look_up_counts = fit_predictors(["abcdefg"])
    (counts,), *encoded = look_up_counts(["abcdefg"])
    assert predictors.table(counts, *encoded)[0].all()
    assert not predictors.table(counts, *encoded, leave_out=True)[0].any()


@pytest.mark.parametrize("counts", [[0, 1, 254], [255], [3, 2**40, 0, 255, 256]])
def test_packed_counts_round_trip(counts):
    assert unpack_counts(pack_counts(np.array(counts))).tolist() == counts


@pytest.mark.parametrize("counts", [[], [15], [14, 15, 16], [15, 2**16, 14, 254]])
def test_packed_counts_round_trip_at_nibble_boundary(counts):
    assert unpack_counts(pack_counts(np.array(counts, np.int64))).tolist() == counts


@pytest.mark.parametrize("keys", [[], [5], [0, 0xFFFF, 0x10000, 2**40 + 1, 2**63 - 1]])
def test_packed_tally_round_trips(keys):
    tally = np.array([keys, keys[::-1]], np.uint64)
    assert [
        column.tolist() for column in unpack_tally(pack_tally(*tally))
    ] == tally.tolist()


def test_packed_tally_is_smaller_than_packed_columns():
    (tally,) = tally_events(
        *texts_to_bytes(pa.array([generate_text(0, 3000)])), np.ones(1, bool)
    )
    assert len(pack_tally(*tally)) < 0.85 * len(pack(*tally))


@pytest.fixture(scope="module")
def varied_section():
    """Predictors, bytes, offsets and tally for 4 MB of random words with few repeated bigrams."""
    rng = np.random.default_rng(0)
    words = rng.integers(ord("a"), ord("i"), (50_000, 7), np.uint8)
    words[:, -1] = ord(" ")
    data = words[rng.integers(0, len(words), 600_000)].ravel()
    offsets = np.arange(0, len(data) + 1, 4200)
    (tally,) = tally_events(data, offsets, np.ones(1000, bool))
    return (
        Predictors(np.bincount(byte_pairs(data, offsets), minlength=2**16)),
        data,
        offsets,
        tally,
    )


def peak_bytes(func):
    tracemalloc.start()
    try:
        func()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_section_processing_uses_bounded_memory(varied_section):
    predictors, data, offsets, tally = varied_section
    counts = [*predictors.look_up([tally])]
    train_mask = np.ones(1000, bool)
    mixer = fit_mixer([])
    fitting_peak = peak_bytes(
        lambda: [*count_mixer_inputs(predictors, counts, data, offsets, train_mask)]
    )
    scoring_peak = peak_bytes(
        lambda: code_lengths(predictors, counts, mixer, data, offsets)
    )
    assert max(fitting_peak, scoring_peak) / len(data) < 40


def test_page_lookup_uses_bounded_memory(varied_section):
    predictors, *_, (events, counts) = varied_section
    tallies = [mixing.Tally(events[n::50], counts[n::50]) for n in range(50)]
    assert (
        peak_bytes(lambda: [*map(len, predictors.look_up(tallies))]) / len(events) < 48
    )


def test_task_releases_freed_array_memory_to_os():
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    arrays = [np.ones(100_000, np.uint8) for _ in range(1000)]
    arrays = arrays[::-10]
    rss_before = get_rss_bytes()
    assert not [*iter_chunks([])]
    assert rss_before - get_rss_bytes() > 5 * sum(array.nbytes for array in arrays)


@pytest.mark.parametrize("pages", [2, 300])
def test_paging_counts_preserves_cells(pages):
    texts = [generate_text(seed, 900) for seed in range(4)]
    predictors, look_up_counts = fit_predictors(texts)
    (counts,), *encoded = look_up_counts(texts)
    paged_counts = (
        unpack_counts(pack_counts(page)) for page in np.array_split(counts, pages)
    )
    actual, expected = (
        predictors.table(source, *encoded)[0] for source in (paged_counts, counts)
    )
    assert np.array_equal(actual, expected)


@pytest.mark.parametrize(
    "values", [[7], [0, 2**63 - 1], [2**62 + n**3 for n in range(500)]]
)
def test_batched_event_ranking_preserves_order(monkeypatch, values):
    monkeypatch.setattr(mixing, "_EVENTS_RANKED_AT_ONCE", 10)
    events = np.random.default_rng(0).choice(values, 3000)
    distinct, ranks = np.unique(events, return_inverse=True)
    assert np.array_equal(mixing.rank_events(events), distinct)
    assert np.array_equal(events, ranks)


def test_model_unpickles_on_worker_without_package_installed():
    script = "import pickle, sys; sys.modules['ebbroute'] = None; pickle.load(sys.stdin.buffer)"
    pickled = cloudpickle.dumps(Predictors)
    subprocess.run([sys.executable, "-c", script], input=pickled, check=True)


def test_scores_edge_case_rows(spark, either_strategy):
    rows = [(n, generate_text(n, 40).title()) for n in range(30)] + [
        (2, generate_text(2, 40).title())
    ] * 2
    rows += [
        (31, None),
        (32, ""),
        (None, "the É é\xa0x"),
        (33, "\tÉ </s>\x0b"),
        (34, generate_text(0, 90_000)),
    ]
    scores = score_documents(documents(spark, rows), table_bits=14)
    assert_same_rows(scores.drop("score", "bits_per_byte"), unigram_rows(rows))
    assert all(
        -math.inf < score < 0 < bits
        for score, bits in as_tuples(scores["score", "bits_per_byte"])
    )


def test_handles_empty_training_set(spark):
    assert score_documents(documents(spark, []), table_bits=10).isEmpty()
    held_out_row = score_documents(
        documents(spark, [(None, "abc")]), table_bits=10
    ).first()
    assert (held_out_row["base_score"], held_out_row["bits_per_byte"]) == (
        0,
        pytest.approx(8),
    )
