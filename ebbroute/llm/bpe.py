"""Byte-level BPE encoding and decoding, with tree concatenation for long texts.

A long text is recursively split at its midpoint, regardless of word boundaries, into short leaves.
Spark encodes the leaves in parallel, and the results are merged pairwise up the tree. Each merge
re-encodes a growing window around the boundary until it shares a token with each side.

The result is exact: a token sequence is the encoding of its text if every adjacent pair is
(Berglund and van der Merwe, 2023), and after splicing at shared tokens every adjacent pair comes
from one of three valid encodings.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    octet_length,
    posexplode,
    sequence,
    xxhash64,
)

from ebbroute.llm.arrays import (
    sizes_to_offsets,
    to_binary_array,
    iter_chunks,
    to_list_array,
    texts_to_bytes,
)
from ebbroute.llm.frames import with_batch_columns
from ebbroute.llm.tiles import align_batches_to_groups
from ebbroute.llm.vocabulary import WordEncoder, byte_alphabet, read_tokenizer

# Bytes of context on either side that can affect where the split pattern starts a new word.
_PATTERN_CONTEXT_LENGTH = 16


class ByteLevelCodec(WordEncoder):
    """A byte-level tokenizer that can also decode ids and merge the encodings of adjacent texts."""

    def __init__(self, definition: dict):
        super().__init__(definition)
        self._bytes = definition["spellings"]
        self._margin = definition["margin"]
        self._sizes, self._unknown = (
            pc.binary_length(self._bytes).to_numpy(),
            len(self._bytes) - 1,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(
            (flat_ids < 0) | (flat_ids > self._unknown), self._unknown, flat_ids
        )
        data, token_offsets = texts_to_bytes(self._bytes.take(flat_ids))
        counts = pc.list_value_length(ids).fill_null(0).to_numpy()
        rows = to_binary_array(data, token_offsets[sizes_to_offsets(counts)])
        try:
            return rows.cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(
                [row.decode(errors="replace") for row in rows.to_pylist()], pa.string()
            )

    def concatenate(self, leaves: list[np.ndarray]) -> np.ndarray:
        """Merge the encodings of consecutive segments into the encoding of the full text."""
        if len(leaves) == 1:
            return leaves[0]
        middle = len(leaves) // 2
        return self._join(
            self.concatenate(leaves[:middle]), self.concatenate(leaves[middle:])
        )

    def _join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ids = np.concatenate([left, right])
        radius = self._margin
        while True:
            first = max(len(left) - radius, 0)
            last = min(len(left) + radius, len(ids))
            data, old_offsets = texts_to_bytes(self._bytes.take(ids[first:last]))
            # Tokens can split multi-byte characters, so drop partial ones at the window edges.
            text = data.tobytes().decode(errors="ignore")
            skipped_bytes = int(np.argmax(np.append(data[:3] & 0xC0 != 0x80, True)))
            new_ids = np.array(
                self.tokenizer.encode(text, add_special_tokens=False).ids, np.int32
            )
            new_offsets = skipped_bytes + sizes_to_offsets(self._sizes[new_ids])

            starts, old_idx, new_idx = np.intersect1d(
                old_offsets[:-1], new_offsets[:-1], True, True
            )
            stops, boundary = old_offsets[old_idx + 1], old_offsets[len(left) - first]
            is_match = ids[first + old_idx] == new_ids[new_idx]
            before, after = (
                np.flatnonzero(
                    is_match
                    & (starts >= low + self._margin)
                    & (stops <= high - self._margin)
                )
                for low, high in ((0, boundary), (boundary, len(data)))
            )
            if (len(before) or first == 0) and (len(after) or last == len(ids)):
                prefix_end, start = (
                    (first + old_idx[before[0]], new_idx[before[0]])
                    if first
                    else (0, 0)
                )
                if last == len(ids):
                    return np.concatenate([ids[:prefix_end], new_ids[start:]])
                suffix_start = first + old_idx[after[0]]
                stop = new_idx[after[0]]
                return np.concatenate(
                    [ids[:prefix_end], new_ids[start:stop], ids[suffix_start:]]
                )
            radius *= 2


def read_codec(tokenizer_path: str) -> dict:
    """Load a `ByteLevelCodec` definition: the tokenizer definition plus each token's bytes."""
    definition = read_tokenizer(tokenizer_path)
    if definition["normalises"] or definition["marks_word_ends"]:
        raise ValueError(f"The tokens of {tokenizer_path} do not spell out their text.")
    tokenizer = WordEncoder(definition).tokenizer
    char_to_byte = {ord(char): byte for byte, char in enumerate(byte_alphabet())}
    added = {
        n: token.content.encode()
        for n, token in tokenizer.get_added_tokens_decoder().items()
    }
    token_bytes = {
        token_id: added.get(token_id) or token.translate(char_to_byte).encode("latin1")
        for token, token_id in tokenizer.get_vocab().items()
    }
    return definition | {
        "spellings": pa.array(
            [token_bytes.get(n, b"") for n in range(max(token_bytes) + 2)],
            "large_binary",
        ),
        "margin": _PATTERN_CONTEXT_LENGTH + max(map(len, added.values()), default=0),
    }


def _split_into_leaves(docs: DataFrame, leaf_bytes: int) -> DataFrame:
    """Split texts into leaves, deduplicated per (`doc_id`, `text_key`) with a count in `copies`."""

    def bisect_text(text: str) -> list[str]:
        if len(text) < 2 or len(text.encode()) <= leaf_bytes:
            return [text]
        return bisect_text(text[: len(text) // 2]) + bisect_text(text[len(text) // 2 :])

    def split_batch(texts: pa.Array) -> list[pa.Array]:
        return [pa.array(map(bisect_text, texts.to_pylist()), pa.list_(pa.string()))]

    keyed_docs = docs.withColumn("text_key", xxhash64("doc_id", "text"))
    return (
        with_batch_columns(
            keyed_docs, ["text"], "text array<string>", lambda: split_batch
        )
        .select("doc_id", "text_key", posexplode("text").alias("leaf", "text"))
        .groupBy("doc_id", "text_key", "leaf", "text")
        .agg(count("*").alias("copies"))
    )


def encode_texts(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    leaf_bytes: int = 32_768,
    round_trip: bool = False,
) -> DataFrame:
    """Tokenize each `text` into (`doc_id`, `ids`), exactly matching the `tokenizers` library.

    Special tokens are not added, but any that appear in the text are encoded. `round_trip` adds a
    `decoded` column with the ids decoded back to text. Texts longer than `leaf_bytes` are split
    recursively, and the rest are encoded without a shuffle. `leaf_bytes` does not affect the result.

    Null or empty texts produce empty lists. There is one output row per input row, including rows
    with null or duplicate ids, so empty input gives empty output. Other columns are ignored.
    """
    definition = docs.sparkSession.sparkContext.broadcast(read_codec(tokenizer_path))
    output_fields = "ids array<int>" + ", decoded string" * round_trip

    def build_outputs(codec: ByteLevelCodec, ids: pa.ListArray) -> dict[str, pa.Array]:
        return (
            {"ids": ids, "decoded": codec.decode(ids)} if round_trip else {"ids": ids}
        )

    def make_encoder(output_fn: Callable) -> Callable:
        def encode(batches):
            codec = None
            for chunk in iter_chunks(batches):
                codec = codec or ByteLevelCodec(definition.value)
                passthrough = {
                    name: chunk[name] for name in chunk.schema.names if name != "text"
                }
                ids = to_list_array(*codec.encode(chunk["text"]))
                yield pa.record_batch(passthrough | output_fn(codec, ids))

        return encode

    def merge_leaves(batches):
        codec = None
        for rows, offsets in align_batches_to_groups(
            iter_chunks(batches, "ids", 1 << 20), "doc_id", "text_key"
        ):
            codec = codec or ByteLevelCodec(definition.value)
            leaves = [leaf.values.to_numpy() for leaf in rows["ids"]]
            sequences = [
                codec.concatenate(leaves[a:b]) for a, b in zip(offsets, offsets[1:])
            ]
            ids = to_list_array(
                np.concatenate(sequences),
                sizes_to_offsets([len(seq) for seq in sequences]),
            )
            doc_columns = {
                name: rows[name].take(offsets[:-1]) for name in ("doc_id", "copies")
            }
            yield pa.record_batch(doc_columns | build_outputs(codec, ids))

    docs = docs.select(
        col("doc_id").cast("long"), coalesce("text", lit("")).alias("text")
    )
    is_leaf = octet_length("text") <= leaf_bytes
    leaf_schema = "doc_id long, text_key long, leaf int, copies long, ids array<int>"
    long_docs = (
        _split_into_leaves(docs.filter(~is_leaf), leaf_bytes)
        .mapInArrow(make_encoder(lambda _, ids: {"ids": ids}), leaf_schema)
        .repartition("text_key")
        .sortWithinPartitions("text_key", "doc_id", "leaf")
        .mapInArrow(merge_leaves, f"doc_id long, copies long, {output_fields}")
        .withColumn("copies", explode(sequence(lit(1), "copies")))
        .drop("copies")
    )
    short_docs = docs.filter(is_leaf).mapInArrow(
        make_encoder(build_outputs), f"doc_id long, {output_fields}"
    )
    return short_docs.unionByName(long_docs)


def decode_ids(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `ids`, including special tokens, and add or replace the `decoded` column.

    A null list decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8
    becomes U+FFFD, as in the `tokenizers` library.
    """
    definition = encoded.sparkSession.sparkContext.broadcast(read_codec(tokenizer_path))

    def make_decoder() -> Callable:
        codec = ByteLevelCodec(definition.value)
        return lambda ids: [codec.decode(ids)]

    return with_batch_columns(encoded, ["ids"], "decoded string", make_decoder, 1 << 20)
