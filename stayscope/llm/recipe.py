"""Default training corpus settings shared by the queries and the pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stayscope.llm.corpus import DOC_ID
from stayscope.llm.packing import SequenceCapacity
from stayscope.llm.quality import QualityClassifier
from stayscope.llm.tokenizing import Vocabulary
from stayscope.llm.url_filter import ALLOW, BLOCK
from stayscope.sources.tables import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
EOS_TOKEN_ID = 2
# To minimize the sequence count, document slots and attention cost guide placement without
# imposing extra limits.
SEQUENCE_CAPACITY = SequenceCapacity(tokens=1024)
HOLDOUT_MODULUS = 5
# A repeated passage of over 50 words counts as a duplicate regardless of its byte length.
MIN_REPEATED_WORDS = 51
SOURCE_WEIGHTS = (5, 2, 1)
# Each rule is (verdict, host, path).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def vocabulary() -> Vocabulary:
    """Load the byte-level tokenizer from the directory specified by TOKENIZER_DIR."""
    return Vocabulary.load(TOKENIZER_FILE, EOS_TOKEN_ID)


def ids_checksum() -> Column:
    """Return the CRC-32 checksum of the token ``ids`` column."""
    return F.crc32("ids").alias("ids_crc32")


def is_held_out() -> Column:
    """Return whether a document is in the holdout set used to evaluate the classifier."""
    return F.crc32(F.col(DOC_ID).cast("string")) % HOLDOUT_MODULUS == 0


def train_quality_classifier(docs: DataFrame, data_dir: str) -> QualityClassifier:
    """Train a quality classifier on the labels in ``data_dir``, excluding the holdout set."""
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return QualityClassifier.fit(docs, labels.filter(~is_held_out()))


def source_weights(source: Column) -> Column:
    """Assign the default weights to sources round-robin by rank."""
    return F.get(
        F.lit(list(SOURCE_WEIGHTS)), (source["rank"] % len(SOURCE_WEIGHTS)).cast("int")
    )
