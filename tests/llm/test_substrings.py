"""Test substring deduplication against a sequential sliding-window reference implementation."""

import random
from collections import Counter

import pytest

from ebbroute.llm.definitions import REPEAT_REMOVAL_SQL
from ebbroute.llm.queries import repeat_removal
from ebbroute.llm.substrings import remove_repeats, repeat_profile
from tests.comparing import assert_same_rows, as_tuples
from tests.llm import brute_force
from tests.llm.corpus import documents, generate_text, run_sql, write_with_extra_rows

PASSAGE = generate_text(0, 20)


def generate_overlapping_texts(seed):
    """Mix a small vocabulary with shared passages to get overlapping repeats of varying length."""
    rng = random.Random(seed)
    source_words = generate_text(seed, 120).split()

    def sample_segment():
        start = rng.randrange(100)
        noise = rng.choices("ab", [9, 1], k=rng.randrange(30))
        return rng.choice(
            [source_words[start : start + rng.randrange(45)], noise, [PASSAGE]]
        )

    ids = rng.sample(range(-99, 99), 60)
    return {
        n: " ".join(w for _ in range(rng.randrange(4)) for w in sample_segment())
        for n in ids
    }


def test_repeat_removal_matches_reference_sql(spark, small_tables, tmp_path):
    texts = [
        None,
        "",
        " \n",
        PASSAGE,
        "\t" + PASSAGE.replace(" ", "\r\n") + " \xa0 ",
        "x " * 21,
    ]
    edge_case_rows = [
        {"doc_id": 10**6 + i, "text": text} for i, text in enumerate(texts)
    ]
    docs = write_with_extra_rows(small_tables, "documents", edge_case_rows, tmp_path)
    assert_same_rows(
        repeat_removal(spark, str(tmp_path)),
        run_sql(REPEAT_REMOVAL_SQL, documents=docs),
    )


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(20, 10**6), (20, 400), (3, 900), (27, 900)]
)
def test_matches_brute_force_across_window_and_block_sizes(spark, window, block_bytes):
    texts = generate_overlapping_texts(window)
    deduped_df = remove_repeats(documents(spark, texts.items()), window, block_bytes)
    actual = {
        doc_id: brute_force.words(text)
        for doc_id, text in as_tuples(deduped_df["doc_id", "text"])
    }
    assert actual == brute_force.words_without_repeats(texts, window)


def test_preserves_whitespace_in_edge_case_rows(spark, either_strategy):
    long_text = generate_text(1, 50_000)
    words = PASSAGE.split()
    rows = [
        *[(1, f"a\n\n{PASSAGE}", f"a\n\n{PASSAGE}", 0)] * 3,
        *[(2, f" é\t{PASSAGE} b\n", " é\tb\n", 20)] * 2,
        (None, PASSAGE, "", 20),
        (3, None, None, 0),
        (4, f"{long_text} {long_text}", f"{long_text} ", 50_000),
        *(
            (5 + n, " ".join(half), " ".join(half), 0)
            for n, half in enumerate((words[:10], words[10:]))
        ),
    ]
    deduped_df = remove_repeats(documents(spark, (row[:2] for row in rows)))
    expected = [
        (doc_id, text, n_removed, "extra") for doc_id, _, text, n_removed in rows
    ]
    assert_same_rows(deduped_df["doc_id", "text", "n_removed", "text_key_0"], expected)


def test_profile_doubles_window_length_until_no_repeats_remain(spark):
    texts = generate_overlapping_texts(5)
    expected = []
    for length in (5, 10, 20, 40, 80, 160):
        windows = {
            n: brute_force.windows(text.split(), length) for n, text in texts.items()
        }
        counts = Counter(
            window for doc_windows in windows.values() for window in doc_windows
        )
        for doc_id, doc_windows in windows.items():
            starts = [
                start for start, window in enumerate(doc_windows) if counts[window] > 1
            ]
            if covered := {
                start + offset for start in starts for offset in range(length)
            }:
                expected.append((doc_id, length, len(covered)))
    assert_same_rows(
        repeat_profile(documents(spark, texts.items()), block_bytes=2000), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(documents(spark, [])).isEmpty()
