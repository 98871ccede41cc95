"""Allow or block URLs by host and path rules, without joins or Python UDFs.

A rule matches its host and all subdomains when its path is a prefix of the URL's path. The longest
matching rule takes precedence, with ties broken by the longer host. Each URL yields one candidate
key per rule shape, and the keys are looked up in a Bloom filter cascade whose universe is every
candidate key in the corpus. Rows are never shuffled, so host skew adds no cost.
"""

from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stayscope.llm.bloom_cascade import KEY, BloomCascade
from stayscope.llm.corpus import staged
from stayscope.sources.scratch import materialize
from stayscope.sources.tables import collect_bounded

ALLOW = "allow"
BLOCK = "block"
# Limit on distinct rule shapes, i.e. (host label count, path length) pairs.
MAX_RULE_SHAPES = 10_000
# A cascade of this many rules takes about 10 MB. Larger rule sets are applied in multiple passes.
RULES_PER_PASS = 2_000_000

_HOST_AND_PATH_PATTERN = "://([^/?#]*)([^?#]*)"


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a small DataFrame of ``(verdict, host, path)`` rules. Read large sets from files."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<verdict: string, host: string, path: string>>")
    return spark.range(0, 1, numPartitions=1).select(F.inline(typed_rows))


def classify_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Add ``host``, ``path``, matched ``rule`` and ``verdict`` columns.

    ``rules`` has the columns ``verdict``, ``host`` and ``path``. A rule listed with both verdicts
    blocks, a rule without a path matches every path, and a malformed rule raises an error.

    The host runs from the first ``://`` to ``/``, ``?``, ``#`` or the end, with ASCII letters
    lowercased; the path follows, up to ``?`` or ``#``. Both are empty if the URL is null or has
    no ``://``. If no rule matches, ``rule`` is null and the verdict is ``default``. All rows are
    returned, including duplicates. Existing columns with any of the four names are replaced.
    """
    classified = _apply_rules(pages, rules, url, default)
    added_cols = classified.drop("page").columns
    page_cols = [
        F.col("page")[name].alias(name) for name in pages.drop(*added_cols).columns
    ]
    return classified.select(*page_cols, *added_cols)


def filter_allowed_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", default: str = ALLOW
) -> DataFrame:
    """Return the rows that :func:`classify_urls` allows, with their columns unchanged."""
    return (
        _apply_rules(pages, rules, url, default)
        .filter(F.col("verdict") == ALLOW)
        .select("page.*")
    )


def _apply_rules(
    pages: DataFrame, rules: DataFrame, url: str, default: str
) -> DataFrame:
    if default not in (ALLOW, BLOCK):
        raise ValueError(
            f"The default verdict must be {ALLOW} or {BLOCK}, not {default!r}"
        )
    keyed_rules = materialize(_to_keyed_rules(rules))
    shapes = keyed_rules.select("labels", "path_length").distinct()
    shapes = collect_bounded(shapes, "shapes of rules", MAX_RULE_SHAPES)
    url_or_empty = F.coalesce(url, F.lit(""))
    parsed = pages.select(
        F.struct("*").alias("page"),
        _lower_ascii(F.regexp_extract(url_or_empty, _HOST_AND_PATH_PATTERN, 1)).alias(
            "host"
        ),
        F.regexp_extract(url_or_empty, _HOST_AND_PATH_PATTERN, 2).alias("path"),
    )
    keys = _candidate_rule_keys(shapes)
    key_count = pages.count() * len(shapes)
    num_passes = keyed_rules.count() // RULES_PER_PASS + 1
    matched = parsed.withColumn("best", F.lit(None))
    for pass_index in range(num_passes):
        matched = staged(matched) if pass_index else matched
        rule_batch = keyed_rules.filter(
            F.pmod(F.xxhash64(KEY), F.lit(num_passes)) == pass_index
        )
        match = _longest_matching_rule(
            rule_batch, matched.select(F.explode(keys).alias(KEY)), keys, key_count
        )
        matched = matched.withColumn("best", F.greatest("best", match))
    best = F.col("best")
    verdict = (
        F.when(best["blocks"], BLOCK).when(best.isNotNull(), ALLOW).otherwise(default)
    )
    return matched.select(
        *parsed.columns, best[KEY].alias("rule"), verdict.alias("verdict")
    )


def _longest_matching_rule(
    rules: DataFrame, universe: DataFrame, keys: Column, key_count: int
) -> Column:
    """Return the longest rule among a row's candidate keys, as a struct ordered by precedence."""
    rule_filter = BloomCascade.of(rules, universe, key_count)
    block_filter = BloomCascade.of(rules.filter("blocks"), rules, rules.count())

    def to_match_struct(rule: Column) -> Column:
        return F.struct(
            F.length(rule).alias("length"),
            F.length(F.substring_index(rule, "/", 1)).alias("host_length"),
            rule.alias(KEY),
            block_filter.contains(rule).alias("blocks"),
        )

    return F.array_max(
        F.transform(
            F.filter(keys, lambda key: rule_filter.contains(key)), to_match_struct
        )
    )


def _lower_ascii(text: Column | str) -> Column:
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def _to_keyed_rules(rules: DataFrame) -> DataFrame:
    """Validate each rule, concatenate its host and path into a key, and compute its shape."""
    host = _lower_ascii("host")
    path = F.coalesce("path", F.lit(""))
    is_valid = (
        F.col("verdict").isin(ALLOW, BLOCK)
        & host.rlike("^[^/]+$")
        & path.rlike("^(/|$)")
    )
    error_msg = F.concat_ws(
        " ", F.lit("Malformed URL rule:"), "verdict", "host", "path"
    )
    return rules.select(
        F.when(is_valid, F.concat(host, path))
        .otherwise(F.raise_error(error_msg))
        .alias(KEY),
        (F.col("verdict") == BLOCK).alias("blocks"),
        F.size(F.split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )


def _candidate_rule_keys(shapes: Sequence[Row]) -> Column:
    """Build one lookup key per rule shape from a ``host`` suffix and a ``path`` prefix."""
    shape_array = F.from_json(
        F.lit(str([list(shape) for shape in shapes])), "array<array<int>>"
    )
    return F.transform(
        shape_array,
        lambda shape: F.concat(
            F.call_function("substring_index", F.col("host"), F.lit("."), -shape[0]),
            F.left("path", shape[1]),
        ),
    )
