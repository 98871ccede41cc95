"""Merkle trees over texts, built using only Spark SQL functions.

Sentences are the leaves, with paragraphs, sections and the root above them. Equal roots mean
equal texts, and differing subtrees locate the edits. A section ends after a blank line, or after
a paragraph whose digest is below a threshold. With this content-defined chunking, inserting a
paragraph changes its own section but none of the later ones.

Every segment keeps its delimiters, so the leaves cover the full text. Null is treated as empty
text, whose tree is a root without children. Trees are built and compared row by row, so texts are
never shuffled, and empty input produces empty output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stayscope.llm.corpus import DOC_ID, TEXT

_PARAGRAPH_PATTERN = r"[^\n]++\n*+|\n++"
_SENTENCE_PATTERN = r"[^.!?]++[.!?]*+\s*+|[.!?]++\s*+"
# On average, one in eight hex digests sorts below this threshold.
_SECTION_BOUNDARY_THRESHOLD = "2"


def build_merkle_tree(text: Column | str) -> Column:
    """Return a text's ``root``, ``sections`` and ``paragraphs``, with hex SHA-256 digests.

    A section has its ``digest`` and the 1-based indices of its ``first`` and ``last`` paragraphs.
    A paragraph has its ``digest``, its ``length`` in characters and its ``sentences``' digests.
    """

    def build_tree(paragraphs: Column) -> Column:
        return _let(
            _build_sections(paragraphs),
            lambda sections: F.struct(
                _hash_branch("root", sections["digest"]).alias("root"),
                sections.alias("sections"),
                paragraphs.alias("paragraphs"),
            ),
        )

    paragraph_texts = _extract_matches(F.coalesce(text, F.lit("")), _PARAGRAPH_PATTERN)
    return _let(F.transform(paragraph_texts, _build_paragraph_node), build_tree)


def dice_similarity(left: Column, right: Column) -> Column:
    """Return the Dice coefficient of two trees' distinct nodes; only equal trees score 1."""

    def compute_dice(node_sets: Column) -> Column:
        intersection_size = F.size(F.array_intersect(node_sets[0], node_sets[1]))
        return 2 * intersection_size / (F.size(node_sets[0]) + F.size(node_sets[1]))

    return F.when(left["root"] == right["root"], 1.0).otherwise(
        _let(F.array(_nodes(left), _nodes(right)), compute_dice)
    )


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ID, root hash (``fingerprint``) and ``tree`` for storage and comparison."""
    trees = docs.select(DOC_ID, build_merkle_tree(TEXT).alias("tree"))
    return trees.select(DOC_ID, F.col("tree.root").alias("fingerprint"), "tree")


def compare_versions(
    df: DataFrame, text: str, version_columns: Sequence[str]
) -> DataFrame:
    """Compare the column ``text`` with other text columns of the same row.

    Adds ``fingerprint`` and, for each version, ``<version>_fingerprint`` and the Dice similarity
    ``near_<version>``, replacing columns of those names. All rows are kept, including duplicates.
    """
    trees = [
        build_merkle_tree(name).alias(f"tree_{n}")
        for n, name in enumerate([text, *version_columns])
    ]
    base = F.col("tree_0")
    new_columns = {"fingerprint": base["root"]}
    for index, version in enumerate(version_columns, 1):
        other = F.col(f"tree_{index}")
        new_columns |= {
            f"{version}_fingerprint": other["root"],
            f"near_{version}": dice_similarity(base, other),
        }
    passthrough = [
        F.col("row")[name].alias(name) for name in df.drop(*new_columns).columns
    ]
    with_trees = df.select(F.struct("*").alias("row"), *trees)
    return with_trees.select(
        *passthrough, *(col.alias(name) for name, col in new_columns.items())
    )


def locate_edits(df: DataFrame, old_column: str, new_column: str) -> DataFrame:
    """Return the paragraphs ``removed`` from ``old_column`` or ``added`` in ``new_column``.

    The diff descends only where digests differ: it prunes equal roots, then shared sections, and
    keeps the remaining paragraphs found on only one side. Each result has the row's ID, 1-based
    ``section`` and ``paragraph`` numbers, and ``start`` and ``length`` in characters within its
    source text. Content that only moved is not reported, and duplicate rows are reported once.
    """
    tree_pair = F.array(build_merkle_tree(old_column), build_merkle_tree(new_column))
    trees = df.select(DOC_ID, F.explode(F.array(tree_pair)).alias("trees"))
    changed_trees = trees.filter("trees[0].root != trees[1].root").select(
        F.struct(DOC_ID, F.col("trees.root").alias("roots")).alias("pair"),
        F.posexplode("trees").alias("side", "tree"),
    )
    sections = changed_trees.select("pair", "side", F.inline(_outline(F.col("tree"))))
    sections = sections.repartition("pair").dropDuplicates(["pair", "side", "section"])
    sections = _find_unmatched_nodes(
        sections.withColumn("start", _start_offset("section"))
    )
    paragraphs = sections.select(
        "pair", "side", "section", "start", F.inline("paragraphs")
    )
    start = F.col("start") + _start_offset("paragraph", "section")
    return _find_unmatched_nodes(paragraphs.withColumn("start", start)).select(
        f"pair.{DOC_ID}",
        F.when(F.col("side") == 0, "removed").otherwise("added").alias("change"),
        "section",
        "paragraph",
        "start",
        "length",
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` once, so Spark does not re-evaluate it per reference or per array element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def _extract_matches(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def _hash_node(level: str, content: Column) -> Column:
    """Hash a node with a level prefix, for domain separation between leaves and internal nodes."""
    return F.sha2(F.concat(F.lit(f"{level}:"), content), 256)


def _hash_branch(level: str, children: Column) -> Column:
    return _hash_node(level, F.array_join(children, ""))


def _build_paragraph_node(text: Column) -> Column:
    return _let(
        F.transform(
            _extract_matches(text, _SENTENCE_PATTERN),
            lambda sentence: _hash_node("sentence", sentence),
        ),
        lambda sentence_digests: F.struct(
            _hash_branch("paragraph", sentence_digests).alias("digest"),
            F.length(text).alias("length"),
            text.endswith("\n\n").alias("before_blank_line"),
            sentence_digests.alias("sentences"),
        ),
    )


def _build_sections(paragraphs: Column) -> Column:
    def mark_section_end(paragraph: Column, index: Column) -> Column:
        is_boundary = paragraph["before_blank_line"] | (
            paragraph["digest"] < _SECTION_BOUNDARY_THRESHOLD
        )
        return F.when(is_boundary | (index + 1 == F.size(paragraphs)), index + 1)

    def build_section(first: Column, last: Column) -> Column:
        digests = F.transform(
            F.sequence(first, last), lambda n: paragraphs[n - 1]["digest"]
        )
        digest = _hash_branch("section", digests)
        return F.struct(
            digest.alias("digest"), first.alias("first"), last.alias("last")
        )

    def split_into_sections(ends: Column) -> Column:
        return F.transform(
            ends,
            lambda last, i: build_section(
                F.coalesce(F.get(ends, i - 1), F.lit(0)) + 1, last
            ),
        )

    return _let(
        F.array_compact(F.transform(paragraphs, mark_section_end)), split_into_sections
    )


def _nodes(tree: Column) -> Column:
    paragraphs = tree["paragraphs"]
    level_digests = (
        F.array(tree["root"]),
        tree["sections"]["digest"],
        paragraphs["digest"],
    )
    return F.array_distinct(
        F.concat(*level_digests, F.flatten(paragraphs["sentences"]))
    )


def _outline(tree: Column) -> Column:
    """Return a tree's sections and their paragraphs, each with its number, digest and length."""

    def build_paragraph_entry(number: Column) -> Column:
        node = tree["paragraphs"][number - 1]
        fields = (node[name].alias(name) for name in ("digest", "length"))
        return F.struct(number.alias("paragraph"), *fields)

    def build_section_entry(node: Column, index: Column) -> Column:
        paragraphs = F.transform(
            F.sequence(node["first"], node["last"]), build_paragraph_entry
        )
        return F.struct(
            (index + 1).alias("section"),
            node["digest"].alias("digest"),
            F.aggregate(paragraphs["length"], F.lit(0), lambda acc, x: acc + x).alias(
                "length"
            ),
            paragraphs.alias("paragraphs"),
        )

    return F.transform(tree["sections"], build_section_entry)


def _start_offset(order_column: str, *partition_columns: str) -> Column:
    window = Window.partitionBy("pair", "side", *partition_columns).orderBy(
        order_column
    )
    return F.sum("length").over(window) - F.col("length")


def _find_unmatched_nodes(nodes: DataFrame) -> DataFrame:
    """Return the nodes whose digest occurs on only one side of their text pair."""
    digest_window = Window.partitionBy("pair", "digest")
    is_unmatched = F.min("side").over(digest_window) == F.max("side").over(
        digest_window
    )
    return nodes.withColumn("alone", is_unmatched).filter("alone")
