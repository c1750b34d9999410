"""Merkle manifest for a corpus: one root hash covering all documents, and a short inclusion proof for each.

Each source has a tree over its documents ordered by id, and a top-level tree combines the per-source roots
(*subroots*). Each group of ``arity`` consecutive nodes, including a final partial group, is hashed into one parent
until a single node remains. Digests are SHA-256 in lower-case hex, and parents hash that hex text.

Only every ``stride``-th level is stored. Proof generation rebuilds the intermediate levels of one aligned subtree from
its stored descendants and keeps only the required siblings. Each stored level is therefore ``arity ** stride`` times
smaller than the one below, and no task holds more than that many nodes, regardless of source size. Everything runs in
the JVM, and texts are hashed before any shuffle.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstar.operators.publishing import (
    is_published,
    publish_table,
    read_table,
    create_scratch_folder,
    stored,
    temporary_folder,
)

LEAF_FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
ARITY = 3
STRIDE = 6
# One proof step per level: the concatenated digests of the node's left siblings and of its right siblings.
PROOF = "array<struct<left: string, right: string>>"
SUBTREE = ["tree", "subtree"]


class Manifest(NamedTuple):
    """Stored levels of the per-source document trees and the top-level source tree, ordered bottom-up.

    Each node has a ``tree``, a ``position`` in its level, the ``width`` of that level in its tree, and a ``digest``.
    Document leaves also have a ``doc_id``, and leaves of the top-level tree have a ``source``.
    """

    document_levels: list[DataFrame]
    source_levels: list[DataFrame]
    arity: int
    stride: int
    root: str | None


def verified_documents(
    spark: SparkSession, data_dir: str, manifest_dir: str | None = None
) -> DataFrame:
    """Verify every document against the manifest in ``manifest_dir``, writing the manifest first if it is missing."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    manifest = write_manifest(
        documents, manifest_dir or f"{create_scratch_folder(spark)}/manifest"
    )
    return verify_documents(documents, manifest)


def leaf_digest(fields: Sequence[str] = LEAF_FIELDS) -> Column:
    """Return the SHA-256 digest of a row, encoding each field as ``<byte length>:<text>``, or ``-`` if null."""
    values = [F.col(field).cast("string") for field in fields]
    encoded_fields = [
        F.coalesce(F.concat(F.octet_length(value), F.lit(":"), value), F.lit("-"))
        for value in values
    ]
    return F.sha2(F.concat(*encoded_fields), 256)


def write_manifest(
    documents: DataFrame, folder: str, arity: int = ARITY, stride: int = STRIDE
) -> Manifest:
    """Write the manifest of ``documents`` to ``folder`` unless one already exists, and return the stored manifest.

    Every row becomes a leaf, including duplicates, and texts are hashed in full. Within a source, rows are ordered by
    id (nulls first), then by digest. Sources are ordered by their UTF-8 bytes (nulls first). The ``LEAF_FIELDS``
    columns are required and all others are ignored. An empty table has no root. An interrupted run can be resumed from
    its completed levels.
    """
    if arity < 2 or stride < 1:
        raise ValueError(
            "a tree needs an arity of two or more and a stride of one or more"
        )
    spark = documents.sparkSession
    levels_folder = f"{folder}/arity-{arity}"
    if not is_published(spark, f"{folder}/summary"):
        leaves = documents.select(
            F.struct(F.col("source").cast("string").alias("source")).alias("tree"),
            F.col("doc_id").cast("long"),
            leaf_digest().alias("digest"),
        )
        doc_levels = _write_levels(
            leaves, ["doc_id", "digest"], f"{levels_folder}/documents", arity, stride
        )
        subroots = doc_levels[-1].select(
            F.lit(0).alias("tree"), "tree.source", "digest"
        )
        src_levels = _write_levels(
            subroots, ["source"], f"{levels_folder}/sources", arity, stride
        )
        shape = {
            "arity": arity,
            "stride": stride,
            "document_levels": len(doc_levels),
            "source_levels": len(src_levels),
        }
        summary = src_levels[-1].agg(
            F.max("digest").alias("root"),
            *[F.lit(n).alias(key) for key, n in shape.items()],
        )
        publish_table(summary, f"{folder}/summary")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> Manifest:
    """Read a completed manifest that ``write_manifest`` wrote to ``folder``."""
    root, arity, stride, *level_counts = read_table(spark, f"{folder}/summary").first()
    doc_levels, src_levels = (
        [
            read_table(
                spark, f"{folder}/arity-{arity}/{tree_type}/level-{index * stride}"
            )
            for index in range(n_levels)
        ]
        for tree_type, n_levels in zip(["documents", "sources"], level_counts)
    )
    return Manifest(doc_levels, src_levels, arity, stride, root)


def verify_documents(documents: DataFrame, manifest: Manifest) -> DataFrame:
    """Verify each row of a full or partial copy of the corpus against the manifest using an inclusion proof.

    Returns ``doc_id``; the recorded ``leaf``, ``subroot`` and ``root``; the ``proof``; ``folded_root``, recomputed from
    the input row and its proof; and ``verified``, which is true if the two roots match. A modified row does not
    invalidate any other row's proof.

    Each row is matched to the first leaf with the same digest, falling back to the first leaf with the same id.
    Unmatched rows have no proof and fail verification. Duplicate rows produce one result, with their count in
    ``copies``. Columns outside ``LEAF_FIELDS`` are ignored, and empty input produces an empty result.
    """
    leaves = manifest.document_levels[0]
    first_location = F.min(F.struct("tree", "position"))
    by_digest = leaves.groupBy(F.col("digest").alias("claimed")).agg(
        first_location.alias("same_row")
    )
    by_id = leaves.groupBy("doc_id").agg(first_location.alias("same_id"))
    proof_requests = (
        documents.groupBy(
            F.col("doc_id").cast("long").alias("doc_id"), leaf_digest().alias("claimed")
        )
        .agg(F.count("*").alias("copies"))
        .join(by_digest, "claimed", "left")
        .join(by_id, "doc_id", "left")
        .withColumn("place", F.coalesce("same_row", "same_id"))
    )

    # Compute the upper part of each proof once per subtree, and copy it to the leaves only in the final stage.
    parent_proofs = manifest.source_levels[-1].select(
        "tree", "position", F.array().cast(PROOF).alias("proof")
    )
    source_proofs = _build_level_proofs(
        manifest.source_levels, parent_proofs, manifest
    ).join(manifest.source_levels[0].select("position", "source", "digest"), "position")
    parent_proofs = source_proofs.select(
        F.struct("source").alias("tree"),
        F.lit(0).alias("position"),
        "proof",
        F.col("digest").alias("subroot"),
    )
    parent_proofs = _build_level_proofs(
        manifest.document_levels[1:], parent_proofs, manifest
    )

    # Many modified rows can match the same leaf, so split each subtree's requests into batches of bounded size.
    span = manifest.arity**manifest.stride
    no_leaf = F.isnull("place")
    batch_id = F.floor(
        (F.row_number().over(Window.partitionBy(*SUBTREE).orderBy("claimed")) - 1)
        / span
    )
    batches = (
        proof_requests.select(
            F.col("place.tree"),
            F.when(no_leaf, F.xxhash64("claimed"))
            .otherwise(_integer_divide("place.position", span))
            .alias("subtree"),
            (F.col("place.position") % span).cast("int").alias("offset"),
            *["doc_id", "claimed", "copies"],
        )
        .withColumn("turn", batch_id)
        .groupBy(*SUBTREE, "turn")
        .agg(
            F.collect_list(F.struct("offset", "doc_id", "claimed", "copies")).alias(
                "claims"
            )
        )
    )

    def add_leaf_and_proof(request: Column) -> Column:
        proof = _build_proof(request["offset"], manifest)
        return request.withField("leaf", F.get("level_0", request["offset"])).withField(
            "proof", proof
        )

    subtrees = batches.join(
        _group_subtrees(leaves, span).join(_as_parents(parent_proofs), SUBTREE),
        SUBTREE,
        "left",
    )
    computed_root = compute_root_from_proof(F.col("claimed"), F.col("proof"))
    root = F.lit(manifest.root).cast("string")
    return (
        _rebuild_levels(subtrees, manifest.arity, manifest.stride)
        .select("subroot", F.inline(F.transform("claims", add_leaf_and_proof)))
        .select(
            "doc_id",
            "leaf",
            "subroot",
            root.alias("root"),
            "proof",
            computed_root.alias("folded_root"),
            "copies",
        )
        .withColumn("verified", F.coalesce(F.col("folded_root") == root, F.lit(False)))
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Recompute the Merkle root from a leaf digest and its inclusion proof."""
    return F.aggregate(
        proof,
        leaf,
        lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256),
    )


def _write_levels(
    leaves: DataFrame, sort_cols: list[str], folder: str, arity: int, stride: int
) -> list[DataFrame]:
    """Write ``leaves`` ordered by ``sort_cols``, then every ``stride``-th level above until each tree has one node.

    Shallower trees repeat their root on the remaining levels.
    """
    spark, span = leaves.sparkSession, arity**stride
    if not is_published(spark, f"{folder}/level-0"):
        with temporary_folder(spark) as scratch_folder:
            publish_table(
                _assign_node_positions(leaves, sort_cols, scratch_folder),
                f"{folder}/level-0",
            )
    levels = [read_table(spark, f"{folder}/level-0")]
    max_width = levels[0].agg(F.max("width")).first()[0] or 0
    while len(levels) == 1 or max_width > span ** (len(levels) - 1):
        path = f"{folder}/level-{len(levels) * stride}"
        if not is_published(spark, path):
            subtree_roots = _rebuild_levels(
                _group_subtrees(levels[-1], span), arity, stride + 1
            ).select(
                "tree",
                F.col("subtree").alias("position"),
                (_integer_divide(F.col("width") - 1, span) + 1).alias("width"),
                F.get(f"level_{stride}", 0).alias("digest"),
            )
            publish_table(subtree_roots, path)
        levels.append(read_table(spark, path))
    return levels


def _assign_node_positions(
    nodes: DataFrame, sort_cols: list[str], scratch_folder: str
) -> DataFrame:
    """Add each node's ``position`` and its tree's ``width`` without moving a whole tree into one partition.

    Nodes are range-partitioned and sorted. Each partition-local index is then offset by the tree's node count in
    earlier partitions.
    """
    # Range partitioning reads its input twice (once for sampling), so materialise the digests to avoid rehashing.
    hashed_nodes = stored(nodes, scratch_folder)
    sorted_nodes = hashed_nodes.repartitionByRange(
        "tree", *sort_cols
    ).sortWithinPartitions("tree", *sort_cols)
    id_cols = {"task": F.spark_partition_id(), "row": F.monotonically_increasing_id()}
    sorted_nodes = stored(sorted_nodes.withColumns(id_cols), scratch_folder)

    window = Window.partitionBy("tree")
    size = F.col("size")
    offsets = (
        sorted_nodes.groupBy("tree", "task")
        .agg(F.count("*").alias("size"), F.min("row").alias("first_row"))
        .withColumns(
            {
                "before": F.sum(size).over(window.orderBy("task")) - size,
                "width": F.sum(size).over(window),
            }
        )
    )
    position = F.col("row") - F.col("first_row") + F.col("before")
    return sorted_nodes.join(offsets, ["tree", "task"]).select(
        *nodes.columns, position.alias("position"), "width"
    )


def _group_subtrees(level: DataFrame, span: int) -> DataFrame:
    """Group a stored level into one row per aligned subtree, with up to ``span`` ordered digests in ``level_0``."""
    sorted_nodes = F.sort_array(F.collect_list(F.struct("position", "digest")))
    subtrees = level.groupBy("tree", _integer_divide("position", span).alias("subtree"))
    return subtrees.agg(
        F.max("width").alias("width"), sorted_nodes["digest"].alias("level_0")
    )


def _rebuild_levels(subtrees: DataFrame, arity: int, n_levels: int) -> DataFrame:
    """Add columns ``level_1`` to ``level_{n_levels - 1}``. Once a tree has one node, it is carried up unchanged."""

    def compute_parents(nodes: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(nodes), F.lit(arity))
        return F.transform(
            starts,
            lambda start: F.sha2(F.array_join(F.slice(nodes, start, arity), ""), 256),
        )

    for i in range(n_levels - 1):
        nodes, is_below_root = F.col(f"level_{i}"), F.col("width") > arity**i
        subtrees = subtrees.withColumn(
            f"level_{i + 1}",
            F.when(is_below_root, compute_parents(nodes)).otherwise(nodes),
        )
    return subtrees


def _build_proof(offset: Column, manifest: Manifest) -> Column:
    """Build the sibling path for the node at ``offset`` in a rebuilt subtree, then append the subtree's ``proof``."""
    steps = []
    for level in range(manifest.stride):
        nodes = F.col(f"level_{level}")
        node_index = _integer_divide(offset, manifest.arity**level).cast("int")
        n_left = node_index % manifest.arity
        left = F.array_join(F.slice(nodes, node_index - n_left + 1, n_left), "")
        right = F.array_join(
            F.slice(nodes, node_index + 2, manifest.arity - 1 - n_left), ""
        )
        steps.append(
            F.when(
                F.col("width") > manifest.arity**level,
                F.struct(left.alias("left"), right.alias("right")),
            )
        )
    return F.concat(F.array_compact(F.array(*steps)), "proof")


def _build_level_proofs(
    levels: list[DataFrame], proofs: DataFrame, manifest: Manifest
) -> DataFrame:
    """Extend the ``proofs`` of ``levels[-1]`` down to every node of ``levels[0]``, propagating any extra columns."""
    span = manifest.arity**manifest.stride
    extra_cols = proofs.drop("tree", "position", "proof").columns

    def build_node_proof(_: Column, offset: Column) -> Column:
        position = F.col("subtree") * span + offset
        return F.struct(
            position.alias("position"), _build_proof(offset, manifest).alias("proof")
        )

    for level in reversed(levels[:-1]):
        subtrees = _group_subtrees(level, span).join(_as_parents(proofs), SUBTREE)
        rebuilt_subtrees = _rebuild_levels(subtrees, manifest.arity, manifest.stride)
        proofs = rebuilt_subtrees.select(
            "tree", *extra_cols, F.inline(F.transform("level_0", build_node_proof))
        )
    return proofs


def _as_parents(nodes: DataFrame) -> DataFrame:
    """Rename ``position`` to the ``subtree`` join key: node N is the root of subtree N in the stored level below."""
    return nodes.withColumnRenamed("position", "subtree")


def _integer_divide(number: Column | str, divisor: int) -> Column:
    """Apply integer division, which unlike ``/`` is exact for any position."""
    return F.call_function(
        "div", F.col(number) if isinstance(number, str) else number, F.lit(divisor)
    )
