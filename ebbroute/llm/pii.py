"""Pseudonymise personal data (PII) with surrogates that are consistent across the corpus."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, length, octet_length, struct

from ebbroute.llm.arrays import iter_chunks
from ebbroute.llm.entities import (
    IDENTIFIER_PREFILTER,
    PERSON_PREFILTER,
    find_identifiers,
    find_names,
)
from ebbroute.llm.frames import (
    fingerprint,
    broadcast_if_small,
    materialise,
    unique_column_name,
    with_batch_columns,
)
from ebbroute.llm.surrogates import generate_surrogate, match_formatting
from ebbroute.workspace import discard

_MENTION_SCHEMA = (
    "text_key array<long>, start long, stop long, kind string, value string"
)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Find PII mentions (see `entities.Mention`) in each distinct `text`, keyed by `text_key`."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            for prefilter, finder in (
                (IDENTIFIER_PREFILTER, find_identifiers),
                (PERSON_PREFILTER, find_names),
            ):
                candidates = chunk.filter(
                    pc.match_substring_regex(chunk["text"], prefilter)
                )
                texts = enumerate(candidates["text"].to_pylist())
                if mentions := [
                    (row, *mention) for row, text in texts for mention in finder(text)
                ]:
                    rows, *fields = map(pa.array, zip(*mentions))
                    column_names = ["text_key", "start", "stop", "kind", "value"]
                    yield pa.record_batch(
                        [candidates["text_key"].take(rows), *fields], column_names
                    )

    keyed_docs = docs.select(fingerprint("text").alias("text_key"), "text")
    return keyed_docs.mapInArrow(scan_batches, _MENTION_SCHEMA).distinct()


def _propose_surrogates(entities: DataFrame, key: bytes, attempt: int) -> DataFrame:
    def generate_batch(values: pa.Array, kinds: pa.Array) -> list[pa.Array]:
        pairs = zip(kinds.to_pylist(), values.to_pylist())
        return [
            pa.array(
                [generate_surrogate(key, kind, value, attempt) for kind, value in pairs]
            )
        ]

    return with_batch_columns(
        entities, ["value", "kind"], "surrogate string", lambda: generate_batch
    )


def assign_surrogates(mentions: DataFrame, key: bytes) -> DataFrame:
    """Materialise a unique `surrogate` per (`kind`, `value`), distinct from all detected values.

    When entities collide on a surrogate, it goes to the first in sort order. The rest retry,
    drawing from a range that grows with the attempt number, until every entity is assigned.
    """
    pending = entities = materialise(mentions.select("kind", "value").distinct())
    reserved = entities.select(col("value").alias("surrogate"))
    n_pending, staged = entities.count(), [entities]
    for attempt in count():
        accepted = materialise(
            _propose_surrogates(pending, key, attempt)
            .groupBy("surrogate")
            .agg(F.min(struct("kind", "value")).alias("entity"))
            .join(reserved, "surrogate", "left_anti")
            .select("entity.*", "surrogate")
        )
        reserved = reserved.unionByName(accepted, allowMissingColumns=True)
        staged.append(accepted)
        if (n_pending := n_pending - accepted.count()) == 0:
            break
        staged.append(
            pending := materialise(
                pending.join(accepted, ["kind", "value"], "left_anti")
            )
        )
    assignments = materialise(reserved.filter("value IS NOT NULL"))
    discard(*staged)
    return assignments


def _apply(texts: pa.Array, edits: pa.ListArray) -> list[pa.Array]:
    edited_texts, spans_per_text = [], []
    edit_mask = edits.is_valid()
    for text, text_edits in zip(
        texts.filter(edit_mask).to_pylist(), edits.filter(edit_mask).to_pylist()
    ):
        parts, spans, cursor, shift = [], [], 0, 0
        for edit in sorted(text_edits, key=lambda edit: (edit["start"], -edit["stop"])):
            start = edit["start"]
            stop = edit["stop"]
            kind = edit["kind"]
            if start >= cursor:
                parts += text[cursor:start], match_formatting(
                    text[start:stop], kind, edit["surrogate"]
                )
                spans.append((start + shift, start + shift + len(parts[-1]), kind))
                cursor = stop
                shift = shift + len(parts[-1]) - (stop - start)
        edited_texts.append("".join(parts) + text[cursor:])
        spans_per_text.append(spans)
    span_type = pa.struct(
        {"start": pa.int64(), "stop": pa.int64(), "kind": pa.string()}
    )
    spans_per_text = iter(spans_per_text)
    return [
        pc.replace_with_mask(texts, edit_mask, pa.array(edited_texts, texts.type)),
        pa.array(
            [
                next(spans_per_text) if has_edits else []
                for has_edits in edit_mask.to_pylist()
            ],
            pa.list_(span_type),
        ),
    ]


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """Replace names, addresses, account numbers and secrets in each `text` with synthetic values.

    All mentions of an entity map to the same surrogate across the corpus, regardless of
    formatting. Surrogates are unique per entity and never equal a detected real value. They
    preserve kind, gender, script and format, and have valid check digits. They are derived from
    the secret `key`, so runs with the same key agree except where a collision is resolved. Adds a
    `surrogates` column with the `start`, `stop` (character offsets in the output text) and `kind`
    of each replacement. When mentions overlap, the earliest is replaced, with ties going to the
    longest. Staged data containing real values is deleted afterwards.

    Texts without mentions, including null and empty ones, are unchanged. Texts are never
    truncated. Duplicate rows are preserved, and empty input returns no rows. Other columns pass
    through, except that an existing `surrogates` column is overwritten.
    """
    mentions = materialise(find_mentions(docs))
    assignments = assign_surrogates(mentions, key)
    edit = struct("start", "stop", "kind", "surrogate")
    edits = materialise(
        mentions.join(
            broadcast_if_small(assignments, 2 * octet_length("value")),
            ["kind", "value"],
        )
        .groupBy("text_key")
        .agg(
            collect_list(edit).alias("edits"),
            F.sum(64 + length("surrogate")).alias("bytes"),
        )
    )
    discard(mentions, assignments)

    key_col = unique_column_name(docs, "text_key")
    edits = (
        broadcast_if_small(edits, col("bytes"))
        .drop("bytes")
        .toDF(key_col, "surrogates")
    )
    docs_with_edits = docs.drop("surrogates").join(
        edits, fingerprint("text") == col(key_col), "left"
    )
    output_schema = (
        "text string, surrogates array<struct<start:long,stop:long,kind:string>>"
    )
    return with_batch_columns(
        docs_with_edits.drop(key_col),
        ["text", "surrogates"],
        output_schema,
        lambda: _apply,
    )
