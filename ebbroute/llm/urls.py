"""Allow and block rules for URLs, matched through hashed lookup expressions.

A URL is expanded into every host suffix and path prefix that some rule could equal. These meet
the rules in an equi-join on 32 bits of their SHA-256 digest, so the work for a URL does not grow
with the number of rules. Only built-in functions are used.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    conv,
    explode,
    left,
    length,
    lit,
    max_by,
    octet_length,
    regexp_extract,
    sha2,
    split,
    struct,
    substring,
    substring_index,
    transform,
    translate,
    unhex,
)

from ebbroute.llm.frames import (
    fingerprint,
    broadcast_if_small,
    materialise,
    unique_column_name,
)
from ebbroute.workspace import discard

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _digest(host: Column, path: Column) -> Column:
    return unhex(sha2(concat(host, path), 256))


def _digest_prefix(digest: str) -> Column:
    return conv(F.hex(substring(digest, 1, 4)), 16, 10).cast("long")


def _hash_rules(rules: DataFrame) -> DataFrame:
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    usable = rules.filter((col("host") != "") & col("verdict").isin(*VERDICTS))
    hashed = usable.select(
        concat(host, path).alias("rule"),
        "verdict",
        _digest(host, path).alias("rule_digest"),
        F.size(split(host, r"\.")).alias("labels"),
        length(path).alias("path_length"),
    )
    return materialise(
        hashed.distinct().withColumn("short", _digest_prefix("rule_digest"))
    )


def _find_best_rules(
    targets: DataFrame, rules: DataFrame, labels: list, lengths: list
) -> DataFrame:
    """The rule that decides each distinct (`host`, `path`), by the fingerprint `target` of both."""
    suffixes = transform(
        lit(labels).cast("array<int>"),
        lambda count: call_function("substring_index", col("host"), lit("."), -count),
    )
    prefixes = transform(
        lit(lengths).cast("array<int>"), lambda size: left("path", size)
    )
    expressions = (
        targets.withColumn("suffix", explode(array_distinct(suffixes)))
        .withColumn("prefix", explode(array_distinct(prefixes)))
        .select(
            fingerprint("host", "path").alias("target"),
            _digest(col("suffix"), col("prefix")).alias("digest"),
        )
        .withColumn("short", _digest_prefix("digest"))
    )
    hits = expressions.join(
        broadcast_if_small(rules.select("short")), "short", "left_semi"
    )
    same_digest = col("digest") == col("rule_digest")
    confirmed = hits.join(broadcast_if_small(rules, octet_length("rule")), same_digest)
    precedence = struct(length("rule"), col("verdict") == "block", "labels")
    winner = max_by(struct("rule", "verdict"), precedence).alias("winner")
    return confirmed.groupBy("target").agg(winner).select("target", "winner.*")


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = "allow"
) -> DataFrame:
    """Add the `host` and `path` of each `url`, the `rule` that decides it, and its `verdict`.

    `rules` has a `host`, a `path` that is empty or starts with a slash, and a `verdict`, allow or
    block. A rule fits its host and all subdomains, where the path starts with its own. The longest
    rule wins; among equally long ones a block, and then the deeper host. Without a fitting rule,
    `rule` is null and the verdict is `default`.

    The host follows the first `://` and has A-Z lower-cased; the path ends before `?` or `#`. Both
    are empty for a null URL or one without `://`. A rule without a host or a known verdict is
    ignored, and a null path fits all paths. Every row is judged, also a repeated or very long one,
    and an empty table stays empty. Columns named like the four results are replaced.
    """
    if default not in VERDICTS:
        raise ValueError(f"The default verdict must be one of {VERDICTS}.")
    rules = _hash_rules(rules)
    labels, lengths = rules.agg(
        collect_set("labels"), collect_set("path_length")
    ).first()
    url = coalesce("url", lit(""))
    pages = pages.withColumns(
        {
            "host": _ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )

    # URLs that agree as far as any rule reaches are looked up once, however hot their host is.
    host = substring_index("host", ".", -max(labels, default=0))
    path = substring("path", 1, max(lengths, default=0))
    targets = pages.select(host.alias("host"), path.alias("path")).distinct()
    winners = materialise(
        _find_best_rules(targets, rules, sorted(labels), sorted(lengths))
    )
    discard(rules)

    target = unique_column_name(pages, "target")
    found = broadcast_if_small(winners, octet_length("rule")).withColumnRenamed(
        "target", target
    )
    same_target = fingerprint(host, path) == col(target)
    judged = pages.drop("rule", "verdict").join(found, same_target, "left").drop(target)
    return judged.withColumn("verdict", coalesce("verdict", lit(default)))
