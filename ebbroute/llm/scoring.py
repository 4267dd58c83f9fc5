"""Score documents with language models trained on the corpus itself."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import partial, reduce
from itertools import accumulate, batched, groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    explode,
    get,
    length,
    lit,
    log10,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from ebbroute.llm.arrays import (
    sizes_to_offsets,
    iter_chunks,
    hash_words,
    to_list_array,
    downcast_unsigned,
    pack,
    pack_counts,
    pack_tally,
    release_memory,
    find_run_offsets,
    split_words,
    texts_to_bytes,
    unpack,
    unpack_counts,
    unpack_tally,
)
from ebbroute.llm.frames import materialise, with_row_ids
from ebbroute.llm.mixing import (
    EVENT_BITS,
    GATE_SHIFT,
    Counts,
    GateFit,
    Predictors,
    Tally,
    byte_pairs,
    code_lengths,
    count_mixer_inputs,
    fit_gate,
    fit_mixer,
    split_common,
    tally_events,
)
from ebbroute.workspace import (
    max_broadcast_rows,
    cpu_bound_parallelism,
    discard,
    session_settings,
)

SMOOTHING = 0.1

_END_TOKEN = 0
_CHUNKS_PER_TALLY = 8
_PAGES_PER_TASK = 8
_BLOCKS_PER_TASK = 4
_TALLIES_AT_ONCE = 64
_GATE_TALLY_SCHEMA = "gate long, tally binary"
# Blocks are written once and stay on disk until the end, so a higher compression level pays off.
_BLOCK_ZSTD_LEVEL = 7

# Large shuffles run in waves. Each wave frees its shuffle files before the next one writes any.
_NUM_WAVES = 6
_LEAST_PER_WAVE = 6
# Lookup results accumulate on disk, so each wave of pages shrinks by this factor.
_WAVE_SHRINK_FACTOR = 0.75

# Use small read batches: one row holds a whole block of texts, or all of its counts for one page.
_WIDE_ROW_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "8"}


def _words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    return split_words(pc.ascii_lower(texts))


def _hash_tokens(words: pa.Array, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word and append an end token to each text. Return the tokens and their offsets."""
    return np.insert(hash_words(words), offsets[1:], _END_TOKEN), offsets + np.arange(
        len(offsets)
    )


def _join_words(words: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Join each text's words with spaces and append a newline as the end token."""
    joined = pc.binary_join(to_list_array(words.cast(pa.string()), offsets), " ")
    return pc.binary_join_element_wise(joined, "\n", "")


def _symbol_counts(texts: pa.Array) -> pa.RecordBatch:
    words = _words(texts)
    tokens, counts = np.unique(
        _hash_tokens(*words)[0].view(np.int64), return_counts=True
    )
    pair_counts = np.bincount(byte_pairs(*texts_to_bytes(_join_words(*words))))
    pairs = np.flatnonzero(pair_counts)
    return pa.record_batch(
        {
            "is_pair": np.arange(len(pairs) + len(tokens)) < len(pairs),
            "symbol": np.append(pairs, tokens),
            "count": np.append(pair_counts[pairs], counts),
        }
    )


def _stage_symbol_counts(train_docs: DataFrame) -> DataFrame:
    """Materialise the `count` of each `symbol`: a token hash, or a byte pair if `is_pair`."""

    def count_symbols(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk_counts = (_symbol_counts(chunk["text"]) for chunk in iter_chunks(batches))
        for chunks in batched(chunk_counts, _CHUNKS_PER_TALLY):
            groups = pa.Table.from_batches(chunks).group_by(
                ["is_pair", "symbol"], use_threads=False
            )
            sums = groups.aggregate([("count", "sum")])
            yield from sums.rename_columns({"count_sum": "count"}).to_batches()

    partials = train_docs.mapInArrow(
        count_symbols, "is_pair boolean, symbol long, count long"
    )
    return materialise(
        partials.groupBy("is_pair", "symbol").agg(F.sum("count").alias("count"))
    )


def _serialise_block(docs: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", _BLOCK_ZSTD_LEVEL))
    with pa.ipc.new_stream(sink, docs.schema, options=options) as writer:
        writer.write_batch(docs)
    return sink.getvalue().to_pybytes()


def _deserialise_block(block: bytes) -> pa.RecordBatch:
    return pa.ipc.open_stream(block).read_next_batch()


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        yield from batch.to_pylist()


def _stage_blocks(docs: DataFrame) -> DataFrame:
    """Materialise normalised `docs` in blocks of a few MB, each with a `block` id and `size`."""

    def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            texts = _join_words(*_words(chunk["text"]))
            block = _serialise_block(
                chunk.drop_columns("text").append_column("text", texts)
            )
            yield pa.record_batch({"docs": [block], "size": [texts.nbytes]})

    return with_row_ids(
        docs.mapInArrow(build_blocks, "docs binary, size long"), "block"
    )


def _renumber_blocks(blocks: DataFrame) -> tuple[DataFrame, int]:
    """Assign consecutive block ids from 0. Return the renumbered blocks and their count.

    Input ids hold the partition id in the high bits and a per-partition sequence in the low bits.
    """
    partition_id = shiftright("block", 33).cast("int")
    sizes = dict(blocks.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(i, 0) for i in range(max(sizes, default=0) + 1)),
    ]
    block_id = get(lit(np.array(offsets)), partition_id) + col("block") % 2**33
    return blocks.select("docs", block_id.alias("block")), offsets[-1]


def _plan_waves(count: int, decay: float = 1.0) -> list[range]:
    """Split `range(count)` into a few waves, each about `decay` times the size of the previous."""
    cum_weights = np.cumsum(
        decay ** np.arange(max(1, min(_NUM_WAVES, count // _LEAST_PER_WAVE)))
    )
    stops = [round(count * weight / cum_weights[-1]) for weight in cum_weights]
    return [range(*bounds) for bounds in pairwise([0, *stops])]


def _plan_block_waves(count: int, cores: int) -> list[range]:
    """Like `_plan_waves`, but round the wave size down to a multiple of `cores` where possible."""
    waves = _plan_waves(count)
    if size := len(waves[0]) // cores * cores:
        return [
            range(start, min(start + size, count)) for start in range(0, count, size)
        ]
    return waves


def _look_up(
    blocks: DataFrame, predictors: Predictors, pages: int, wave: range
) -> DataFrame:
    """Materialise the `counts` for each (`block`, `section`, `page`) in a wave of pages.

    A page is a range partition of the context hashes. Events are deduplicated per section before
    the shuffle, so even a hot context is sent once per section. A task holds one page at a time.

    The most widely shared events, up to the broadcast limit, are looked up once rather than per
    section: each page has one row with a null `block` holding its `common` events and their counts.
    """
    max_common_per_page = max_broadcast_rows(blocks.sparkSession) // pages
    page_bounds = [
        (page << 32) // pages << EVENT_BITS - 32 for page in (*wave, wave.stop)
    ]

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in _iter_rows(iter_chunks(batches, "docs")):
            docs = _deserialise_block(row["docs"])
            is_train = ~docs["held_out"].to_numpy(zero_copy_only=False)
            encoded = texts_to_bytes(docs["text"])
            tallies = tally_events(
                *encoded, is_train, range(page_bounds[0], page_bounds[-1])
            )
            for section, (events, freqs) in enumerate(tallies):
                offsets = events.searchsorted(np.array(page_bounds, np.uint64))
                if len(nonempty := np.flatnonzero(np.diff(offsets))):
                    parts = (
                        np.split(column, offsets[nonempty[1:]])
                        for column in (events, freqs)
                    )
                    yield pa.record_batch(
                        {
                            "block": np.full(len(nonempty), row["block"]),
                            "section": np.full(len(nonempty), section),
                            "page": wave.start + nonempty,
                            "tally": [*map(pack_tally, *parts)],
                        }
                    )

    def look_up_page(page: pa.Table) -> pa.Table:
        unpacked = (unpack_tally(packed.as_py()) for packed in page["tally"])
        # Copy the events, since a view would keep the full-width frequencies in memory too.
        tallies = [
            Tally(events.copy(), downcast_unsigned(freqs)) for events, freqs in unpacked
        ]
        tallies = split_common(tallies, max_common_per_page)
        common = pa.table(
            {"page": page["page"][:1], "common": [pack_tally(*tallies[-1])]}
        )
        sections = page.select(["block", "section", "page"])
        rows = pa.concat_tables([sections, common], promote_options="default")
        counts = [*map(pack_counts, predictors.look_up(tallies))]
        del tallies
        release_memory()
        return rows.append_column("counts", pa.array(counts))

    key_schema = "block long, section long, page long"
    num_tasks = max(
        cpu_bound_parallelism(blocks.sparkSession), len(wave) // _PAGES_PER_TASK
    )
    return materialise(
        blocks.mapInArrow(build_requests, f"{key_schema}, tally binary")
        .withColumn("task", (col("page") % num_tasks).cast("int"))
        .repartitionById(num_tasks, "task")
        .groupBy("task", "page")
        .applyInArrow(look_up_page, f"{key_schema}, common binary, counts binary")
    )


def _broadcast_common(predictors: Predictors, lookups: DataFrame) -> Broadcast:
    """Broadcast the common events of all pages and their cells for `Predictors.with_common`."""
    pages = sorted(
        lookups.where("block IS NULL").select("page", "common", "counts").collect()
    )
    empty = np.empty(0, np.int64)
    events = np.concatenate(
        [empty, *(unpack_tally(page["common"])[0] for page in pages)]
    )
    counts = np.concatenate([empty, *(unpack_counts(page["counts"]) for page in pages)])
    cells = predictors.common_cells(events, counts)
    return lookups.sparkSession.sparkContext.broadcast((events, cells))


def _section_counts(lookup_rows: Iterable[dict]) -> Iterator[Counts]:
    """Yield the counts for each section of a block. Rows must be sorted by section and page."""
    for _, pages in groupby(lookup_rows, itemgetter("section")):
        yield (unpack_counts(page["counts"]) for page in pages)


def _read_blocks(
    block_rows: DataFrame, func: Callable, schema: str, wave: range
) -> DataFrame:
    """Apply `func` to the documents and per-section counts of each block in a wave."""

    def map_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(
            _iter_rows(iter_chunks(batches, "counts")), itemgetter("block")
        ):
            yield from func(
                _deserialise_block(next(rows)["docs"]), _section_counts(rows)
            )
            release_memory()

    num_tasks = max(
        cpu_bound_parallelism(block_rows.sparkSession), len(wave) // _BLOCKS_PER_TASK
    )
    wave_rows = block_rows.where(col("block").between(wave.start, wave.stop - 1))
    shuffled = wave_rows.repartitionById(
        max(1, min(num_tasks, len(wave))), col("block").cast("int")
    )
    # A block's document row has a null section, so it sorts before the block's count rows.
    return shuffled.sortWithinPartitions("block", "section", "page").mapInArrow(
        map_blocks, schema
    )


def _tally_mixer_inputs(
    predictors: Predictors,
    common: Broadcast,
    docs: pa.RecordBatch,
    counts: Iterable[Counts],
) -> Iterator[pa.RecordBatch]:
    """Count the mixer inputs in a block's training texts, yielding `tally` rows keyed by `gate`."""
    is_train = ~docs["held_out"].to_numpy(zero_copy_only=False)
    predictors = predictors.with_common(*common.value)
    encoded = texts_to_bytes(docs["text"])
    for mixer_inputs, freqs in count_mixer_inputs(
        predictors, counts, *encoded, is_train
    ):
        if len(mixer_inputs):
            starts = find_run_offsets(mixer_inputs >> GATE_SHIFT)[:-1]
            parts = np.split(mixer_inputs, starts[1:]), np.split(freqs, starts[1:])
            gates = mixer_inputs[starts] >> GATE_SHIFT
            yield pa.record_batch({"gate": gates, "tally": [*map(pack, *parts)]})


def _merge_tallies(tallies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    mixer_inputs, freqs = np.hstack(
        [unpack(packed.as_py(), 2) for packed in tallies["tally"]]
    )
    mixer_inputs, inverse = np.unique(mixer_inputs, return_inverse=True)
    return mixer_inputs, np.bincount(inverse, freqs).astype(np.int64)


def _fit_mixer_distributed(
    tallies: DataFrame, blocks: int
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the mixer on the output of `_tally_mixer_inputs`, collecting only the fitted parameters.

    Each gate's tallies are tree-aggregated a few dozen at a time. A gate has a fixed set of
    possible inputs, so group sizes do not grow with the corpus.
    """

    def merge(group: pa.Table) -> pa.Table:
        return pa.table(
            {"gate": group["gate"][:1], "tally": [pack(*_merge_tallies(group))]}
        )

    def fit(gate_tallies: pa.Table) -> pa.Table:
        return pa.Table.from_pylist([fit_gate(*_merge_tallies(gate_tallies))._asdict()])

    num_tasks = cpu_bound_parallelism(tallies.sparkSession)
    num_groups = blocks
    while (num_groups := math.ceil(num_groups / _TALLIES_AT_ONCE)) > 1:
        salted = tallies.withColumn("group", pmod(xxhash64("tally"), lit(num_groups)))
        grouped = salted.repartition(
            max(num_tasks, num_groups), "gate", "group"
        ).groupBy("gate", "group")
        tallies = grouped.applyInArrow(merge, _GATE_TALLY_SCHEMA)
    schema = "gate long, weights array<double>, errors array<double>, variances array<double>"
    fits = materialise(
        tallies.repartition(num_tasks, "gate").groupBy("gate").applyInArrow(fit, schema)
    )
    mixer = fit_mixer(GateFit(*row) for row in sorted(fits.collect()))
    discard(fits)
    return mixer


def _collect_frequent_tokens(vocabulary: DataFrame) -> tuple[pa.Table, int, int]:
    """Return the top tokens within the broadcast limit, and the total and distinct token counts."""
    bit_length = length(F.bin("count"))
    buckets = vocabulary.groupBy(bit_length).agg(F.count("*"), F.sum("count")).collect()
    row_budget = max_broadcast_rows(vocabulary.sparkSession)
    cutoff_bits = 0
    for num_bits, num_distinct, _ in sorted(buckets, reverse=True):
        if (row_budget := row_budget - num_distinct) < 0:
            cutoff_bits = max(cutoff_bits, num_bits)
    frequent = vocabulary.where(bit_length > cutoff_bits).toArrow()
    return frequent, sum(row[2] for row in buckets), sum(row[1] for row in buckets)


def score_documents(
    docs: DataFrame, *, folds: int = 10, table_bits: int = 22
) -> DataFrame:
    """Score each `text` with a context-mixing model and a unigram baseline.

    A document is `held_out` if the CRC-32 of its `doc_id` is a multiple of `folds`. Both models
    train on all other documents. Texts are tokenised into ASCII-lowercased words plus an end token.

    Returns `doc_id`, `held_out`, `n_tokens`, `n_known` (seen in training), `train_tokens`, the
    log10 probabilities `base_score` (unigrams, add-0.1) and `score` (see `mixing`), and the latter
    as `bits_per_byte`.

    Every training context is counted separately. Counts are joined to the texts from a table with
    one page per 2 ** `table_bits` bytes of corpus, which determines task memory, and the most
    common are broadcast. Neither paging nor broadcasting affects the scores. The mixer, a logistic
    classifier with 320 parameters, gets its initial weights from a fit on every byte of every
    training text. It then adapts online throughout each text.

    Null texts are treated as empty, and null ids are held out. Duplicate rows are each counted and
    scored. Texts are never truncated. Without training data, the base score is 0 and each byte
    costs about 8 bits. Empty input returns no rows, and other columns are ignored.
    """
    fold = crc32(col("doc_id").cast("string").cast("binary")) % folds
    docs = docs.select(
        "doc_id", coalesce(fold == 0, lit(True)).alias("held_out"), "text"
    )
    train_docs = docs.where(~col("held_out"))

    symbols = _stage_symbol_counts(train_docs.select("text"))
    pair_counts = np.zeros((256, 256), np.int64)
    for _, pair, count in symbols.where("is_pair").collect():
        pair_counts.flat[pair] = count
    vocabulary = symbols.where("NOT is_pair").drop("is_pair")
    frequent, train_tokens, distinct_tokens = _collect_frequent_tokens(vocabulary)

    spark = docs.sparkSession
    predictors = Predictors(pair_counts)
    staged = _stage_blocks(docs)
    blocks, count = _renumber_blocks(staged)
    pages = 1 + ((staged.agg(F.sum("size")).first()[0] or 0) >> table_bits)
    waves = _plan_block_waves(count, spark.sparkContext.defaultParallelism)
    with session_settings(spark, _WIDE_ROW_CONF):
        lookups = [
            _look_up(blocks, predictors, pages, wave)
            for wave in _plan_waves(pages, _WAVE_SHRINK_FACTOR)
        ]
        all_lookups = reduce(DataFrame.union, lookups)
        common = _broadcast_common(predictors, all_lookups)
        block_rows = blocks.unionByName(
            all_lookups.drop("common"), allowMissingColumns=True
        )
        tally_block = partial(_tally_mixer_inputs, predictors, common)
        tallies = [
            materialise(_read_blocks(block_rows, tally_block, _GATE_TALLY_SCHEMA, wave))
            for wave in waves
        ]
        mixer = _fit_mixer_distributed(reduce(DataFrame.union, tallies), count)
    discard(*tallies)
    unigrams = spark.sparkContext.broadcast(
        (frequent["symbol"].to_numpy(), np.append(frequent["count"].to_numpy(), 0))
    )

    def score_block(
        chunk: pa.RecordBatch, section_counts: Iterable[Counts]
    ) -> Iterator[pa.RecordBatch]:
        frequent_tokens, frequent_counts = unigrams.value
        block_predictors = predictors.with_common(*common.value)
        data, byte_offsets = texts_to_bytes(chunk["text"])
        bits = code_lengths(block_predictors, section_counts, mixer, data, byte_offsets)
        tokens, offsets = _hash_tokens(*split_words(chunk["text"]))
        counts = frequent_counts[
            pd.Index(frequent_tokens).get_indexer(tokens.view(np.int64))
        ]
        is_rare = counts == 0
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"],
                "held_out": chunk["held_out"],
                "n_tokens": np.diff(offsets),
                "gain": np.add.reduceat(np.log10(1 + counts / SMOOTHING), offsets[:-1]),
                "rare": to_list_array(
                    tokens[is_rare].view(np.int64), sizes_to_offsets(is_rare)[offsets]
                ),
                "bits": bits,
                "n_bytes": np.diff(byte_offsets),
            }
        )

    score_fields = (
        "n_tokens long, gain double, rare array<long>, bits double, n_bytes long"
    )
    schema = f"{docs.drop('text').schema.toDDL()}, {score_fields}"
    with session_settings(spark, _WIDE_ROW_CONF):
        scored_waves = [
            with_row_ids(
                _read_blocks(block_rows, score_block, schema, wave), "row"
            ).withColumn("row", col("row") * len(waves) + wave_idx)
            for wave_idx, wave in enumerate(waves)
        ]
    discard(staged, *lookups)
    scored = reduce(DataFrame.union, scored_waves)

    # Fall back to a join for the counts of tokens too rare to be broadcast.
    rare_stats = (
        scored.select("row", explode("rare").alias("symbol"))
        .join(vocabulary, "symbol")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(log10(1 + col("count") / SMOOTHING)).alias("rare_gain"),
        )
    )
    oov_log_prob = math.log10(
        SMOOTHING / (train_tokens + SMOOTHING * (distinct_tokens + 1))
    )
    base_score = col("n_tokens") * oov_log_prob + col("gain") + zeroifnull("rare_gain")
    return scored.join(rare_stats, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_tokens") - F.size("rare") + zeroifnull("rare_known")).alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (col("bits") * -math.log10(2)).alias("score"),
        (col("bits") / col("n_bytes")).alias("bits_per_byte"),
    )
