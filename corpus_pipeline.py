"""Convert the documents in a data directory into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)`` that processes the previous stage's full
output. All stages except the last preserve the document columns. Submit the job with::

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA OUTPUT

With ``--stages FOLDER``, an interrupted job resumes after the last completed stage.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stayscope.llm import recipe
from stayscope.llm.corpus import TEXT, staged
from stayscope.llm.mixing import Mix
from stayscope.llm.packing import assemble_sequences, pack_documents
from stayscope.llm.resuming import run_stages
from stayscope.llm.simhash import drop_near_duplicates
from stayscope.llm.suffix_dedup import remove_repeated_spans
from stayscope.session import get_cluster_session
from stayscope.sources.tables import read_table, compute_table_digest


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in ``sf_dir``."""
    return recipe.train_quality_classifier(docs, sf_dir).keep_accepted(docs)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per near-duplicate group. Texts with no words form one group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated spans that reach 400 bytes or exceed 50 words. Texts may become empty."""
    deduped_df = remove_repeated_spans(docs, min_words=recipe.MIN_REPEATED_WORDS)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", F.length(TEXT).cast(docs.schema["n_chars"].dataType)
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents that contain words, up to three times each, to match the source weights."""
    return Mix.plan(docs, recipe.source_weights).documents()


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk its token IDs and its position in a training sequence."""
    extra_columns = [recipe.ids_checksum(), "ids"]
    return pack_documents(
        docs, recipe.vocabulary(), recipe.SEQUENCE_CAPACITY, extra_columns
    )


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing intermediate Parquet to the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = staged(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def resume_pipeline(spark: SparkSession, sf_dir: str, checkpoint_dir: str) -> DataFrame:
    """Like :func:`run_pipeline`, but save stages in ``checkpoint_dir`` and skip completed ones.

    All stages rerun if the documents or labels change. Use a new directory after changing settings.
    """
    docs, labels = (read_table(spark, sf_dir, name) for name in ("documents", "labels"))
    version = f"documents: {compute_table_digest(docs)}; labels: {compute_table_digest(labels)}"
    return run_stages(docs, STAGES, sf_dir, checkpoint_dir, version)


def main() -> None:
    """Run the pipeline and write one Parquet row per training sequence."""
    parser = ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "data", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--stages", help="a folder for the stages' results, which a rerun keeps"
    )
    options = parser.parse_args()
    spark = get_cluster_session()
    data_dir = options.data
    chunks_df = (
        resume_pipeline(spark, data_dir, options.stages)
        if options.stages
        else run_pipeline(spark, data_dir)
    )
    assemble_sequences(chunks_df).write.parquet(options.output)


if __name__ == "__main__":
    main()
