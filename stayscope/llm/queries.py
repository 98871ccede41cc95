"""Predefined queries over the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables.

Each query applies one operator to a full table with the default settings. Where the operator
produces text, token ids or files, the query reports sizes and digests instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm import quality, recipe
from stayscope.llm.corpus import DOC_ID
from stayscope.llm.mixing import Mix
from stayscope.llm.neighbours import find_nearest_neighbours
from stayscope.llm.packing import pack_documents
from stayscope.llm.simhash import find_near_duplicate_groups
from stayscope.llm.suffix_dedup import find_repeated_spans
from stayscope.llm.token_store import read_tokens, write_tokens
from stayscope.llm.url_filter import classify_urls, build_rule_table
from stayscope.llm.warc import read_warc, write_warc
from stayscope.sources.scratch import new_scratch_path
from stayscope.sources.tables import read_table

QUERY_ID_MODULUS = 100


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id among its near duplicates."""
    return find_near_duplicate_groups(read_table(spark, data_dir, "documents"))


def packed_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position after packing into 1,024-token sequences."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, recipe.vocabulary(), recipe.SEQUENCE_CAPACITY, [recipe.ids_checksum()]
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier on labels outside the holdout set and score every document."""
    docs = read_table(spark, data_dir, "documents")
    score = recipe.train_quality_classifier(docs, data_dir).score()
    scored = docs.select(
        DOC_ID, recipe.is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its longest matching URL rule, defaulting to allow."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    return classify_urls(pages, build_rule_table(spark, recipe.URL_RULES)).drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document with the default source weights."""
    return Mix.plan(
        read_table(spark, data_dir, "documents"), recipe.source_weights
    ).usage()


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is covered by duplicate 400-byte substrings.

    Those bytes are removed. A repeated passage of over 50 words may be shorter than that or differ
    in whitespace, so the last two columns measure all such passages, whether removed or not.
    """
    docs = read_table(spark, data_dir, "documents")
    return find_repeated_spans(docs, passage_words=recipe.MIN_REPEATED_WORDS).select(
        DOC_ID,
        "n_bytes",
        _count_covered_bytes("spans").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        _count_covered_bytes("passages").alias("repeated_passage_bytes"),
        F.size("passages").cast("long").alias("n_repeated_passages"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, then read them back and return the record metadata."""
    output = output or new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), output)
    digest = F.substring_index("payload_digest", ":", -1).alias("payload_digest")
    records = read_warc(spark, output)
    return records.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write token ids to compressed files, then read them back and return counts and checksums."""
    output = output or new_scratch_path(spark, "tokens")
    write_tokens(read_table(spark, data_dir, "documents"), output, recipe.vocabulary())
    return read_tokens(spark, output).select(
        DOC_ID, "start", "n_tokens", recipe.ids_checksum()
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of each embedding whose id is divisible by 100."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors, vectors.filter(F.col("vec_id") % QUERY_ID_MODULUS == 0)
    )


def _count_covered_bytes(spans_column: str) -> Column:
    return F.aggregate(
        spans_column,
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
