"""Quality rules that compare a document's make-up with that of its language.

Two histograms describe a text: its characters by class, and its words by which of the language's
commonest words they are. Prose stays close to the language's reference in both. Shouting, symbol
noise and keyword lists do not. Only built-in functions are used, and no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_contains,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    flatten,
    length,
    lit,
    log2,
    median,
    octet_length,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from ebbroute.llm.frames import broadcast_if_small, materialise, unique_column_name
from ebbroute.operators.ordered import top_n_per_group

_SPACE = r"\x20\x09-\x0D"
_SYMBOLS = "#*$%&|<>"

# Capitals, letters without case, digits and the punctuation of sentences. Small letters, white
# space and everything else complete the seven classes.
_RARE_CHAR_CLASSES = (
    r"\p{Lu}\p{Lt}",
    r"\p{Lo}\p{Lm}\p{M}",
    r"\p{N}",
    r".,;:?!'\"()\p{Pd}\p{Pi}\p{Pf}",
)
_NUM_CHAR_CLASSES = len(_RARE_CHAR_CLASSES) + 3

# Longer words cannot be common words, which bounds the width of a reference.
_MAX_COMMON_WORD_LENGTH = 64


@dataclass(frozen=True)
class QualityRules:
    """The limits by which documents are kept. Distances run from 0 (equal) to 1 (disjoint)."""

    min_words: int = 50
    max_repeat_percent: int = 50
    common_words: int = 16
    max_char_distance: float = 0.33
    max_word_distance: float = 0.32
    min_reference_documents: int = 5


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """`use(value)`, with the value computed once even where a lambda reads it for every item."""
    return transform(array(value), lambda bound: use(bound))[0]


def _prevent_inlining(value: Column) -> Column:
    """A column that the optimiser cannot copy into the filters and projections that read it."""
    return explode(array(value))


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))


def _words(text: Column) -> Column:
    return array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")


def _count(text: Column, char_class: str) -> Column:
    return length(regexp_replace(text, f"[^{char_class}]+", ""))


def _character_stats(text: Column) -> Column:
    """A struct of the counts by character class, `word_chars` and `n_symbols`."""

    def tally(rest: Column) -> Column:
        blanks = octet_length(text) - octet_length(replace(text, lit(" ")))
        return struct(
            length(text).alias("all"),
            blanks.alias("blanks"),
            length(rest).alias("rest"),
            _count(rest, _SPACE).alias("breaks"),
            _count(rest, _SYMBOLS).alias("symbols"),
            array(*(_count(rest, chars) for chars in _RARE_CHAR_CLASSES)).alias(
                "rarer"
            ),
        )

    def summarise(n: Column) -> Column:
        small = n["all"] - n["rest"] - n["blanks"]
        spaces = n["blanks"] + n["breaks"]
        others = n["rest"] - n["breaks"] - _array_sum(n["rarer"])
        return struct(
            concat(array(small, spaces, others), n["rarer"]).alias("classes"),
            (n["all"] - spaces).alias("word_chars"),
            n["symbols"].alias("n_symbols"),
        )

    return _bind(_bind(regexp_replace(text, r"[\p{Ll} ]+", ""), tally), summarise)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    return _bind(lines, lambda filled: size(filled) - size(array_distinct(filled)))


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that the text has more than once."""
    windows = transform(
        sequence(lit(0), size(words) - 3),
        lambda at: struct(
            xxhash64(words[at], words[at + 1], words[at + 2]).alias("key"),
            at.alias("at"),
        ),
    )

    def covered(ordered: Column) -> Column:
        later = sequence(lit(1), size(ordered) - 1)
        twins = F.filter(later, lambda i: ordered[i]["key"] == ordered[i - 1]["key"])
        places = transform(
            twins,
            lambda i: array(
                *(ordered[j]["at"] + k for j in (i - 1, i) for k in range(3))
            ),
        )
        return size(array_distinct(flatten(places)))

    return when(size(words) > 3, _bind(sort_array(windows), covered)).otherwise(0)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda so_far, value: so_far + value)


def _shares(counts: Column) -> Column:
    return _bind(
        _array_sum(counts),
        lambda whole: transform(counts, lambda n: try_divide(n, whole)),
    )


def _word_histogram(words: Column, common: Column) -> Column:
    """How often each common word occurs, and then how many other words there are."""

    def tally(found: Column) -> Column:
        counts = transform(common, lambda w: size(found) - size(array_remove(found, w)))
        return array_append(counts, size(words) - size(found))

    return _bind(F.filter(words, lambda word: array_contains(common, word)), tally)


def jensen_shannon_distance(counts: Column, reference: Column) -> Column:
    """The distance between two histograms, from 0 to 1; null if either is null or all zero."""

    def term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)))

    terms = zip_with(
        _bind(counts, _shares),
        _bind(reference, _shares),
        lambda p, q: term(p, q) + term(q, p),
    )
    return sqrt(F.abs(_array_sum(terms) / 2))


def build_language_references(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """The typical histograms of each `lang`, from all its documents of at least `min_words`.

    `char_histogram` holds the median share of each class in thousandths, which junk in the corpus
    cannot pull far. `word_histogram` counts each of `common_words`, and then all other words;
    equally common words rank alphabetically. A null language, or one with too few documents, gets
    no reference.
    """
    usable = (
        docs.filter(col("lang").isNotNull())
        .select(
            "lang", "text", _prevent_inlining(_words(_text_or_empty())).alias("words")
        )
        .filter(size("words") >= max(rules.min_words, 1))
    )
    shares = _bind(_character_stats(_text_or_empty())["classes"], _shares)
    medians = (
        median(F.round(col("shares")[i] * 1000)) for i in range(_NUM_CHAR_CLASSES)
    )
    characters = (
        usable.select(
            "lang",
            size("words").alias("n_words"),
            _prevent_inlining(shares).alias("shares"),
        )
        .groupBy("lang")
        .agg(
            array(*medians).alias("char_histogram"),
            F.sum("n_words").alias("n_words"),
            count("*").alias("n_documents"),
        )
        .filter(col("n_documents") >= rules.min_reference_documents)
    )
    counts = (
        usable.select("lang", explode("words").alias("word"))
        .filter(octet_length("word") <= _MAX_COMMON_WORD_LENGTH)
        .groupBy("lang", "word")
        .count()
    )
    commonest = (
        top_n_per_group(counts, ["lang"], [desc("count"), "word"], rules.common_words)
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("word", "count"))).alias("top"))
    )
    others = (col("n_words") - _array_sum(col("top.count"))).cast("long")
    return characters.join(commonest, "lang").select(
        "lang",
        "char_histogram",
        col("top.word").alias("common_words"),
        array_append("top.count", others).alias("word_histogram"),
    )


def _exceeds_distance_limit(
    distance: str, limit: float, bins: int, items: str
) -> Column:
    """Whether a distance exceeds its limit by more than chance explains for so few items.

    Drawing n items from the reference itself gives a squared distance of (bins - 1) / (8 n ln 2)
    on average.
    """
    chance = try_divide(lit((bins - 1) / (8 * math.log(2))), col(items))
    return col(distance) ** 2 > limit**2 + chance


def evaluate_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add measures of each `text`, the `reason` to reject it, if any, and whether it is `kept`.

    `references` come from `language_references`, by default of these very documents. Words are
    runs of anything but ASCII white space. The measures are `n_words`, `word_chars`, `n_symbols`,
    `n_dup_lines` (lines with a word that equal an earlier one), `n_repeat_words` (words in a
    three-word window that occurs twice), and the Jensen-Shannon distances `char_distance` and
    `word_distance` from the reference of its `lang`. `base_failed` marks texts too short or too
    repetitive for histograms to mean much; they are never kept. A value at its limit passes.

    A null text is empty and so too short. A document whose language has no reference has null
    distances, and only the base rules apply. Texts count whole, however long. Repeated rows are
    judged alike, an empty table stays empty, and columns named like a result are replaced.
    """
    if references is None:
        references = build_language_references(docs, rules)
    language, reference, measures = (
        unique_column_name(docs, s) for s in ("lang", "reference", "measures")
    )
    width = octet_length(array_join("common_words", " "))
    known = broadcast_if_small(materialise(references), width).select(
        xxhash64("lang").alias(language),
        struct("char_histogram", "common_words", "word_histogram").alias(reference),
    )
    typical = col(reference)

    def measure(words: Column, characters: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": characters["word_chars"],
            "n_symbols": characters["n_symbols"],
            "n_dup_lines": _count_duplicate_lines(_text_or_empty()),
            "n_repeat_words": _count_repeated_words(words),
        }
        histograms = {
            "char": characters["classes"],
            "word": _word_histogram(words, typical["common_words"]),
        }
        distances = (
            jensen_shannon_distance(own, typical[f"{kind}_histogram"]).alias(
                f"{kind}_distance"
            )
            for kind, own in histograms.items()
        )
        return struct(
            *(n.cast("long").alias(name) for name, n in counts.items()), *distances
        )

    measured = docs.join(known, xxhash64("lang") == col(language), "left").withColumn(
        measures,
        _prevent_inlining(
            _bind(
                _words(_text_or_empty()),
                lambda w: _bind(
                    _character_stats(_text_or_empty()), lambda c: measure(w, c)
                ),
            )
        ),
    )
    names = measured.schema[measures].dataType.names
    short = col("n_words") < rules.min_words
    repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    odd_chars = _exceeds_distance_limit(
        "char_distance", rules.max_char_distance, _NUM_CHAR_CLASSES, "word_chars"
    )
    odd_words = _exceeds_distance_limit(
        "word_distance", rules.max_word_distance, rules.common_words + 1, "n_words"
    )
    reason = (
        when(short, "too short")
        .when(repetitive, "repetitive")
        .when(odd_chars, "unusual characters")
        .when(odd_words, "unusual words")
    )
    return (
        measured.withColumns({name: col(measures)[name] for name in names})
        .withColumns(
            {
                "base_failed": short | repetitive,
                "kept": reason.isNull(),
                "reason": reason,
            }
        )
        .drop(language, reference, measures)
    )
