"""Fitted preprocessing that converts prepared rows to feature vectors for any model family."""

from dataclasses import asdict, dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.concurrency import run_concurrently
from stayscope.features.categories import Vocabulary, as_category, index_categories
from stayscope.features.numeric import (
    NumericRule,
    rules_to_sql_arrays,
    fit_numeric_rules,
    transform_numeric_features,
    array_to_columns,
)
from stayscope.features.recipe import (
    NON_FEATURE_COLUMNS,
    DEFAULT_PREPROCESSING_CONFIG,
    Encoding,
    Recipe,
)
from stayscope.functions.values import quoted
from stayscope.operators.frequencies import COLUMN
from stayscope.schema import ID, get_existing_columns, require_columns
from stayscope.sources import documents
from stayscope.sources.sinks import write_table
from stayscope.sources.tables import collect_bounded, create_local_dataframe

FEATURES = "features"
NUMBERS = "_numbers"
CODES = "_codes"


@dataclass(frozen=True)
class Preprocessor:
    """A fitted preprocessing pipeline. Numeric features precede categorical ones in the vector."""

    recipe: Recipe
    rules: dict[str, NumericRule]
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls, df: DataFrame, config: Recipe = DEFAULT_PREPROCESSING_CONFIG
    ) -> "Preprocessor":
        """Fit on all rows of ``df``, scanning them in a single job."""
        counts = config.count_features(df)

        def fit_rules() -> dict[str, NumericRule]:
            rules_df = fit_numeric_rules(counts.numbers, config.bounds())
            rows = {row[COLUMN]: row for row in collect_bounded(rules_df, "features")}
            return {
                name: NumericRule.from_row(rows[name])
                for name in config.numeric_features(df)
            }

        def fit_vocabulary() -> Vocabulary:
            categories_df = index_categories(
                counts.texts, min_rows=config.min_category_rows
            )
            return Vocabulary.of(categories_df, config.categorical_features(df))

        return cls(
            config, *run_concurrently(df.sparkSession, [fit_rules, fit_vocabulary])
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Preprocessor":
        """Load a preprocessor written by :meth:`save`."""
        metadata = documents.read_json(spark, f"{path}/preprocessor.json")
        if metadata is None:
            raise FileNotFoundError(f"No preprocessor is saved in {path}")
        rules = {name: NumericRule(**rule) for name, rule in metadata["rules"].items()}
        vocabulary = Vocabulary.of(
            spark.read.parquet(f"{path}/vocabulary"), metadata["categorical"]
        )
        return cls(Recipe(**metadata["recipe"]), rules, vocabulary)

    def save(self, path: str) -> None:
        """Write the config and numeric rules as JSON, and the vocabulary as Parquet."""
        write_table(self.vocabulary.table, f"{path}/vocabulary")
        metadata = {
            "recipe": asdict(self.recipe),
            "rules": {name: rule._asdict() for name, rule in self.rules.items()},
            "categorical": list(self.vocabulary.sizes),
        }
        documents.write_json(
            self.vocabulary.table.sparkSession, f"{path}/preprocessor.json", metadata
        )

    def width(self, encoding: Encoding) -> int:
        """Return the size of the feature vector."""
        categorical_width = (
            self.vocabulary.width if encoding.one_hot else len(self.vocabulary.sizes)
        )
        return len(self.rules) + categorical_width

    def matrix(self, df: DataFrame, encoding: Encoding) -> DataFrame:
        """Return model input as plain columns, with one-hot features as an array of indices."""
        if encoding.one_hot:
            active_slots = self.vocabulary.hot_slots(len(self.rules))
            categorical_cols = [
                active_slots,
                F.lit(self.width(encoding)).alias("width"),
            ]
        else:
            categorical_cols = list(self.vocabulary.sizes)
        return self._encode(df, encoding).select(
            ID, *array_to_columns(NUMBERS, self.rules), *categorical_cols
        )

    def vectors(self, df: DataFrame, encoding: Encoding) -> DataFrame:
        """Assemble all features into one MLlib vector, keeping the ID, label and fold."""
        encoded_df = self._encode(df, encoding)
        categorical_cols = list(self.vocabulary.sizes)
        if encoding.one_hot:
            encoded_df, categorical_cols = self._with_indicators(encoded_df)
        numeric_vector = _with_vector_size(
            array_to_vector(F.col(NUMBERS)), "_number_vector", len(self.rules)
        )
        assembler = VectorAssembler(
            inputCols=["_number_vector", *categorical_cols], outputCol=FEATURES
        )
        # With size-only metadata, trees treat one-hot slots as continuous, which is a third faster.
        features = _with_vector_size(F.col(FEATURES), FEATURES, self.width(encoding))
        assembled_df = assembler.transform(encoded_df.select("*", numeric_vector))
        return assembled_df.select(
            *get_existing_columns(df, NON_FEATURE_COLUMNS), features
        )

    def compact(self, df: DataFrame, encoding: Encoding) -> DataFrame:
        """Like :meth:`vectors`, but return two arrays: numeric values and one-hot feature codes."""
        codes = F.array(*map(quoted, self.vocabulary.sizes)).cast("array<int>")
        numeric_array = F.col(NUMBERS)
        if not encoding.one_hot:
            numeric_array = F.concat(numeric_array, codes)
            codes = F.array().cast("array<int>")
        features = numeric_array.cast("array<double>").alias(NUMBERS), codes.alias(
            CODES
        )
        return self._encode(df, encoding).select(
            *get_existing_columns(df, NON_FEATURE_COLUMNS), *features
        )

    def gathered(self, df: DataFrame) -> DataFrame:
        """Pack all features into a struct for tasks that apply the rules and encoding themselves.

        Only features with too many categories to keep in memory are encoded in advance.
        """
        require_columns(df, [*self.rules, *self.vocabulary.sizes])
        inlined = self.vocabulary.inlined
        numeric_cols = [F.expr(f"double({quoted(name)})") for name in self.rules]
        categorical_cols = [
            as_category(name) if name in inlined else F.expr(f"int({quoted(name)})")
            for name in self.vocabulary.sizes
        ]
        fields = [
            column.alias(f"_{index}")
            for index, column in enumerate(numeric_cols + categorical_cols)
        ]
        joined_df = self.vocabulary.joined(self.recipe.reshape(df), without=inlined)
        return joined_df.select(
            *get_existing_columns(df, NON_FEATURE_COLUMNS),
            F.struct(*fields).alias(FEATURES),
        )

    def feature_names(self, encoding: Encoding) -> DataFrame:
        """Return each vector slot's name, as ``num__<column>`` or ``cat__<column>_<category>``."""
        names = [f"num__{name}" for name in self.rules]
        if not encoding.one_hot:
            names += [f"cat__{name}" for name in self.vocabulary.sizes]
        spark = self.vocabulary.table.sparkSession
        names_df = create_local_dataframe(
            spark, enumerate(names), "slot int, feature string"
        )
        if not encoding.one_hot:
            return names_df
        name = F.concat(F.lit("cat__"), "feature", F.lit("_"), "category")
        return names_df.union(
            self.vocabulary.with_slots(len(self.rules)).select("slot", name)
        )

    def _encode(self, df: DataFrame, encoding: Encoding) -> DataFrame:
        """Add the transformed numeric array and replace categorical features with their codes."""
        require_columns(df, [*self.rules, *self.vocabulary.sizes])
        rule_arrays = rules_to_sql_arrays(self.rules.values())
        numeric_array = transform_numeric_features(
            self.rules, rule_arrays, encoding.scale
        )
        return self.vocabulary.encode(
            self.recipe.reshape(df).withColumn(NUMBERS, numeric_array)
        )

    def _with_indicators(self, encoded_df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Add a sparse one-hot vector per non-empty feature, also returning the new column names.

        Unseen values map to an extra last code, whose slot the encoder drops. Column metadata
        supplies each feature's cardinality, so fitting the encoder does not scan the data.
        """
        cardinalities = {
            name: size + 1 for name, size in self.vocabulary.sizes.items() if size
        }
        if not cardinalities:
            return encoded_df, []
        index_cols = {
            f"_{name}_index": F.expr(f"double(pmod({quoted(name)}, {count}))").alias(
                f"_{name}_index",
                metadata={"ml_attr": {"type": "nominal", "num_vals": count}},
            )
            for name, count in cardinalities.items()
        }
        indexed_df = encoded_df.select("*", *index_cols.values())
        output_cols = [f"_{name}" for name in cardinalities]
        encoder = OneHotEncoder(
            inputCols=list(index_cols), outputCols=output_cols, dropLast=True
        )
        return encoder.fit(indexed_df).transform(indexed_df), output_cols


def build_numeric_rule_table(
    df: DataFrame, config: Recipe = DEFAULT_PREPROCESSING_CONFIG
) -> DataFrame:
    """Fit only the numeric rules and return one row per feature, including its vector slot."""
    counts = config.count_features(df.drop(*config.categorical_features(df)))
    slot = F.array_position(F.lit(config.numeric_features(df)), F.col(COLUMN)) - 1
    return fit_numeric_rules(counts.numbers, config.bounds()).select(
        F.col(COLUMN).alias("feature"),
        slot.cast("int").alias("slot"),
        *NumericRule._fields,
        "is_constant",
    )


def _with_vector_size(vector: Column, name: str, size: int) -> Column:
    """Alias a vector column with size metadata, so MLlib need not read rows to infer the size."""
    return vector.alias(name, metadata={"ml_attr": {"num_attrs": size}})
