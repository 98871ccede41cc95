"""Categorical preprocessing: vocabulary fitting and ordinal encoding at any cardinality."""

import json
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.functions.values import quoted
from stayscope.operators.frequencies import COLUMN, Frequencies
from stayscope.operators.joins import join_lookup, estimate_row_bytes
from stayscope.operators.ordering import running_totals
from stayscope.sources.scratch import materialize
from stayscope.sources.tables import collect_bounded, create_local_dataframe

MISSING_CATEGORY = "Missing"
UNSEEN_CODE = -1

# Per-feature size limit for keeping categories in driver memory (about 1,000 short values).
MAX_INLINED_BYTES = 128 * 2**10
# Up to this many categories, a linear search is faster than a hash lookup.
MAX_LINEAR_SEARCH_CATEGORIES = 48


@dataclass(frozen=True)
class Vocabulary:
    """The categories seen in training, as a table of ``(feature, category, row_count, code)``.

    The table stays distributed because a free-text column can have as many categories as rows.
    ``sizes`` holds each feature's cardinality, in feature order. ``inlined`` holds the
    category-to-code mappings of low-cardinality features, most frequent category first.
    """

    table: DataFrame
    sizes: dict[str, int]
    inlined: dict[str, dict[str, int]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Fit a vocabulary on ``columns`` with no minimum category frequency."""
        counts = Frequencies.of(
            df.select(*(as_category(name).alias(name) for name in columns))
        )
        return cls.of(index_categories(counts.texts), columns)

    @classmethod
    def of(cls, table: DataFrame, columns: Sequence[str]) -> "Vocabulary":
        """Build a vocabulary from a materialized table, collecting small features to the driver."""
        stats_df = table.groupBy("feature").agg(
            F.count("*"), F.sum(estimate_row_bytes(table))
        )
        sizes = dict.fromkeys(columns, 0)
        inlined = {name: {} for name in columns}
        for name, size, size_bytes in collect_bounded(
            stats_df, "features", len(columns)
        ):
            sizes[name] = size
            if size_bytes > MAX_INLINED_BYTES:
                del inlined[name]
        inlined_df = table.filter(F.col("feature").isin(*inlined))
        rows = collect_bounded(
            inlined_df, "categories", sum(sizes[name] for name in inlined)
        )
        for row in sorted(rows, key=lambda row: (-row.row_count, row.category)):
            inlined[row.feature][row.category] = row.code
        return cls(table, sizes, inlined)

    @property
    def width(self) -> int:
        """Return the total category count, which is the number of one-hot slots."""
        return sum(self.sizes.values())

    def with_slots(self, first_slot: int = 0) -> DataFrame:
        """Return the table with each category's vector ``slot``, assigned by feature, then code."""
        offset = _lookup_code(F.col("feature"), self._offsets(first_slot))
        return self.table.withColumn("slot", offset + F.col("code"))

    def encode(self, df: DataFrame) -> DataFrame:
        """Replace each category with its code, or -1 if it was not seen in training.

        Features with up to a few dozen categories use an inline lookup. Each remaining feature
        uses a hash join, either broadcast or salted shuffle depending on its measured size.
        """
        inline_lookups = {
            name: codes
            for name, codes in self.inlined.items()
            if len(codes) <= MAX_LINEAR_SEARCH_CATEGORIES
        }
        return self.joined(df, without=inline_lookups).withColumns(
            {
                name: _lookup_code(as_category(name), codes)
                for name, codes in inline_lookups.items()
            }
        )

    def joined(self, df: DataFrame, without: Collection[str]) -> DataFrame:
        """Encode the features not listed in ``without``, using one lookup join per feature."""
        encoded_df = df
        for name in [name for name in self.sizes if name not in without]:
            joined_df = self._with_code(
                encoded_df.withColumn("_category", as_category(name)), name
            )
            code = F.coalesce("_code", F.lit(UNSEEN_CODE))
            encoded_df = joined_df.withColumn(name, code).drop("_category", "_code")
        return encoded_df

    def hot_slots(self, first_slot: int = 0) -> Column:
        """Return the active one-hot indices of an encoded row, in ascending order."""
        slots_sql = ", ".join(
            f"if({quoted(name)} = {UNSEEN_CODE}, {UNSEEN_CODE}, {quoted(name)} + {offset})"
            for name, offset in self._offsets(first_slot).items()
        )
        return F.expr(f"array_remove(array({slots_sql}), {UNSEEN_CODE}) AS hot_slots")

    def _with_code(self, rows: DataFrame, name: str) -> DataFrame:
        if name in self.inlined:
            schema = "_category string, _code int"
            codes_df = create_local_dataframe(
                rows.sparkSession, self.inlined[name].items(), schema
            )
            return rows.join(F.broadcast(codes_df), "_category", "left")
        codes_df = self.table.filter(F.col("feature") == name).select(
            "category", "code"
        )
        return join_lookup(
            rows, codes_df.toDF("_category", "_code"), ["_category"], "left"
        )

    def _offsets(self, first_slot: int) -> dict[str, int]:
        return dict(
            zip(self.sizes, accumulate(self.sizes.values(), initial=first_slot))
        )


def as_category(name: str) -> Column:
    """Cast a column to a string category. Nulls share a category with the literal 'Missing'."""
    return F.expr(f"coalesce(string({quoted(name)}), '{MISSING_CATEGORY}')")


def index_categories(
    counts_df: DataFrame, by: Sequence[str] = (), min_rows: int = 1
) -> DataFrame:
    """Index each feature's categories from 0 in code-point order and materialize the result."""
    frequent_df = counts_df.filter(F.col("n") >= min_rows).withColumn("one", F.lit(1))
    ranked_df = running_totals(frequent_df, [*by, COLUMN], ["value"], ["one"])
    return materialize(
        ranked_df.selectExpr(
            *by,
            f"{COLUMN} AS feature",
            "value AS category",
            "n AS row_count",
            "int(one_through - 1) AS code",
        )
    )


def _lookup_code(key: Column, mapping: dict[str, int]) -> Column:
    """Look up ``key`` in ``mapping`` by linear search, returning -1 if it is not found.

    Passing the keys as JSON takes one JVM call, and Catalyst folds it to a constant.
    """
    keys = F.from_json(F.lit(json.dumps(list(mapping))), "array<string>")
    codes = F.expr(f"array({', '.join(map(str, [UNSEEN_CODE, *mapping.values()]))})")
    return F.get(codes, F.array_position(keys, key).cast("int"))
