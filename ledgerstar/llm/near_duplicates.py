"""Near-duplicate detection for texts (SimHash) and embeddings (lattice-based locality-sensitive hashing).

Both jobs follow the same steps. Exact duplicates are collapsed first. Each distinct item is then hashed to a *home*
cell and probes a few neighbouring cells, so that a similar pair collides in the home cell of one of the two. Hot cells
are split into tiles of bounded size, each tile compares its home items with its probes and emits a spanning forest
instead of all pairs, and the forests are merged into connected components.
"""

from collections.abc import Iterator
from itertools import combinations, count, product, repeat
from math import acos, comb, pi

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerstar.operators.publishing import create_scratch_folder

# Expected maximum number of home items, and of probes, per tile.
TILE_SIZE = 512
SHINGLES_PER_BATCH = 1 << 16
VECTORS_PER_BATCH = 256
EDGES_PER_BATCH = 1 << 19

SKETCH_BITS = 64
# Allowed false-negative rate of the sketch filter for pairs exactly at the similarity threshold.
SKETCH_MISS_RATE = 1e-5
# A cell with this many probes is too large to filter in one task. Counts are estimated from a 1-in-N sample of items.
HOT_CELL_THRESHOLD = 4096
HOT_CELL_SAMPLING_FACTOR = 64

# The Hamming code of length 31 has 2**26 codewords; every 31-bit value is within one bit of exactly one of them.
CODE_BITS = 31
COVERING_RADIUS = 1
PARITY_CHECKS = [
    sum(1 << bit for bit in range(CODE_BITS) if (bit + 1) >> row & 1)
    for row in range(5)
]

# The 240 shortest vectors of the E8 lattice. Each is the offset from a cell to a neighbour that shares a face with it.
E8_ROOTS = np.array(
    [coords for coords in product((-1, 0, 1), repeat=8) if sum(map(abs, coords)) == 2]
    + [coords for coords in product((-0.5, 0.5), repeat=8) if sum(coords) % 2 == 0]
)


def document_simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group, using a maximum Hamming distance of 3."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return simhash_groups(documents, shingle_words=3, max_distance=3).drop("text_hash")


def simhash_groups(
    documents: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    tile_side: int = TILE_SIZE,
    earlier_versions: DataFrame | None = None,
) -> DataFrame:
    """Group documents whose 64-bit SimHash fingerprints differ in at most ``max_distance`` bits. No match is missed.

    Each fingerprint is replicated to every codeword of a covering code within the covering radius plus the threshold,
    where it collides with all similar fingerprints that decode to that codeword. Over all 64 bits this would take about
    10,000 copies. A matching pair differs in at most ``max_distance // 2`` bits in one of its halves, so the code is
    applied to each half with that threshold instead, which takes 31 copies in total at the default distance.

    Returns one row per input row: ``doc_id``, ``text_hash`` (distinguishes texts that share an id), ``fingerprint``
    in hex, ``component_id`` (the smallest id in the connected component) and ``kept`` (whether the row has that id).
    A null or blank text has fingerprint zero and is matched like any other; long texts are not truncated. Duplicate
    rows get the same result, and texts that share an id may be connected through it. A row with a null id matches
    nothing and is kept. Other columns are ignored, and empty input gives empty output.

    ``earlier_versions`` optionally holds the texts before cleaning, keyed by ``doc_id``. Versions of the given
    documents are matched and returned as additional rows. Only their fingerprints are shuffled.
    """
    spark = documents.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark))

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py() or b"", shingle_words) for text in texts],
            pa.int64(),
        )

    text = F.col("text").cast("string")
    columns = [
        F.col("doc_id").cast("long"),
        F.xxhash64(text).alias("text_hash"),
        simhash(text.cast("binary")).alias("bits"),
    ]
    fingerprints = documents.select(*columns).checkpoint()
    if earlier_versions is not None:
        earlier = (
            earlier_versions.select(*columns)
            .checkpoint()
            .join(fingerprints, "doc_id", "left_semi")
        )
        fingerprints = fingerprints.union(
            earlier.join(fingerprints, ["doc_id", "text_hash"], "left_anti")
        ).checkpoint()
    distinct = (
        fingerprints.dropna(subset="doc_id")
        .groupBy("bits")
        .agg(F.min("doc_id").alias("id"))
        .checkpoint()
    )

    # The XOR masks that map a fingerprint half to its nearby codewords depend only on its syndrome.
    masks_by_syndrome = [[] for _ in range(CODE_BITS + 1)]
    for weight in range(COVERING_RADIUS + max_distance // 2 + 1):
        for mask in map(
            sum, combinations([1 << bit for bit in range(CODE_BITS)], weight)
        ):
            parities = (
                (mask & check).bit_count() % 2 << row
                for row, check in enumerate(PARITY_CHECKS)
            )
            masks_by_syndrome[sum(parities)].append(mask)
    mask_lookup = F.from_json(F.lit(str(masks_by_syndrome)), "array<array<long>>")
    halves = [
        F.shiftrightunsigned("bits", shift).bitwiseAND((1 << CODE_BITS) - 1)
        for shift in (0, 32)
    ]
    syndrome = sum(
        F.bit_count(F.col("half").bitwiseAND(check)) % 2 * 2**row
        for row, check in enumerate(PARITY_CHECKS)
    )
    probes = (
        distinct.select("id", F.posexplode(F.array(*halves)).alias("side", "half"))
        .withColumn("flips", F.explode(F.get(mask_lookup, syndrome)))
        .select(
            (F.col("half").bitwiseXOR(F.col("flips")) * 2 + F.col("side")).alias(
                "cell"
            ),
            (F.bit_count("flips") <= COVERING_RADIUS).alias("home"),
            "id",
        )
    )

    def compare_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            ids = members.field("id").to_numpy()
            bits = members.field("bits").to_numpy().view(np.uint64)
            root_ids = ids.copy()
            for tile, n_home in _iter_tile_slices(batch):
                distances = np.bitwise_count(
                    bits[tile][:n_home, None] ^ bits[tile][n_home:]
                )
                left, right = np.nonzero((distances <= max_distance) & (distances > 0))
                root_ids[tile] = ids[tile][
                    _union_find(len(ids[tile]), left, right + n_home)
                ]
            yield _build_star_edges(ids, root_ids)

    edges = _build_tiles(probes, distinct, tile_side).mapInArrow(
        compare_fingerprints, "id long, link long"
    )
    groups = distinct.join(connected_components(edges), "id", "left")
    component_id = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "id"))
    return fingerprints.join(groups, "bits", "left").select(
        "doc_id",
        "text_hash",
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("doc_id")).alias("kept"),
    )


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    """Return the bitwise majority of the XXH64 hashes of a text's shingles, as a signed integer."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    n_shingles = len(words) - width + 1 if words else 0
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, SHINGLES_PER_BATCH):
        columns = [
            words[start + shift : start + shift + SHINGLES_PER_BATCH]
            for shift in range(width)
        ]
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, map(b" ".join, zip(*columns)), repeat(42)),
            "<u8",
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), "little", signed=True
    )


def embedding_lattice_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's match count and near-duplicate group within its label, at cosine similarity >= 0.98."""
    embeddings = spark.read.parquet(f"{data_dir}/embeddings.parquet")
    return lattice_groups(embeddings, min_cosine=0.98, within="label")


def lattice_groups(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    *,
    tables: int = 12,
    lattices_per_table: int = 3,
    n_probes: int = 3,
    tile_side: int = TILE_SIZE,
) -> DataFrame:
    """Group vectors with cosine similarity of at least ``min_cosine``, optionally per value of the ``within`` column.

    In each of ``tables`` hash tables, the unit vector is randomly projected to ``8 * lattices_per_table`` dimensions
    and decoded to the nearest E8 points. That is its home cell, and it also probes the ``n_probes`` neighbouring cells
    whose faces are nearest. With millions of vectors nearly every cell has collisions, so a probe carries only a
    sketch (the signs of 64 further projections), and the full vector is joined only to cells that contain a similar
    sketch. Candidate pairs are verified in double precision, so there are no false positives. With the defaults,
    recall is over 98% at the threshold and higher for closer pairs. A pair that collides in several tables is counted
    only in the first, so matches are counted without materialising the full list of pairs.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows matched directly),
    ``component_id`` (the smallest id in the connected component) and ``kept`` (whether the row has that id). A row
    matches nothing if its id, ``within`` value or vector is null, or the vector is empty, zero or has a null or
    non-finite component. Vectors of different lengths never match. Duplicate rows match each other, and vectors that
    share an id may be grouped through it. Other columns are ignored, and empty input gives empty output.
    """
    spark = embeddings.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(create_scratch_folder(spark))

    # The cell width is ten times the Euclidean distance between two unit vectors at the threshold.
    cell_width = 10 * max(2 - 2 * min_cosine, 1e-6) ** 0.5
    # A sign differs with probability angle / pi (Charikar, 2002), so the Hamming distance of two sketches is binomial.
    p_flip = acos(min(min_cosine, 1)) / pi
    distance_pmf = [
        comb(SKETCH_BITS, k) * p_flip**k * (1 - p_flip) ** (SKETCH_BITS - k)
        for k in range(SKETCH_BITS)
    ]
    max_sketch_distance = int(
        np.searchsorted(np.cumsum(distance_pmf), 1 - SKETCH_MISS_RATE)
    )

    scope = F.col(within) if within else F.lit(0)
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & scope.isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )
    digest = F.concat_ws(
        " ", *[F.hex(F.xxhash64(F.lit(salt), scope, "embedding")) for salt in range(2)]
    )
    keyed_embeddings = embeddings.select(
        F.col("vec_id").cast("long"),
        F.when(is_valid, digest).alias("digest"),
        F.xxhash64(scope, F.size("embedding")).alias("scope"),
        "embedding",
    )

    @F.arrow_udf("cells array<long>, sketch long")
    def hash_vectors(vectors: pa.Array, scopes: pa.Array) -> pa.Array:
        cells = np.empty((len(vectors), tables * (1 + n_probes)), np.int64)
        sketches = np.empty(len(vectors), np.int64)
        lengths = vectors.value_lengths().to_numpy()
        for length in np.unique(lengths):
            mask = lengths == length
            matrix = vectors.filter(mask).flatten().to_numpy().reshape(-1, length)
            cells[mask], sketches[mask] = _compute_cells_and_sketches(
                matrix, cell_width, tables, lattices_per_table, n_probes
            )
        cells += scopes.to_numpy()[:, None]
        cell_lists = pa.ListArray.from_arrays(
            np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1], cells.ravel()
        )
        return pa.StructArray.from_arrays([cell_lists, sketches], ["cells", "sketch"])

    hashed = hash_vectors("embedding", "scope")
    distinct = (
        keyed_embeddings.dropna(subset="digest")
        .groupBy(F.col("digest").alias("shared_digest"), "scope")
        .agg(
            F.min("vec_id").alias("first_id"),
            F.count("*").alias("copies"),
            F.first("embedding").alias("embedding"),
        )
        .withColumns(
            {
                "id": F.monotonically_increasing_id(),
                "cells": hashed["cells"],
                "sketch": hashed["sketch"],
            }
        )
        .checkpoint()
    )
    probes = distinct.select(
        "id", "sketch", F.posexplode("cells").alias("slot", "cell")
    ).select(
        "cell", (F.col("slot") % (1 + n_probes) == 0).alias("home"), "id", "sketch"
    )
    candidates = _filter_probes_by_sketch(probes, max_sketch_distance)

    def verify_cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"].flatten()
            ids, first_ids, copies = (
                members.field(name).to_numpy() for name in ("id", "first_id", "copies")
            )
            cells = (
                members.field("cells")
                .flatten()
                .to_numpy()
                .reshape(-1, tables, 1 + n_probes)
            )
            vectors = members.field("embedding")
            sketches = members.field("sketch").to_numpy().view(np.uint64)
            root_ids = first_ids.copy()
            match_counts = np.zeros(len(ids), np.int64)
            for (tile, n_home), cell in zip(
                _iter_tile_slices(batch), batch["cell"].to_numpy()
            ):
                unit_vectors = _normalize_vectors(
                    vectors[tile].flatten().to_numpy().reshape(len(ids[tile]), -1)
                )
                left, right = np.nonzero(
                    unit_vectors[:n_home] @ unit_vectors[n_home:].T >= min_cosine
                )
                # Some probes bypass the sketch filter. Reapply it so the result does not depend on which ones did.
                mask = (
                    np.bitwise_count(
                        sketches[tile][left] ^ sketches[tile][right + n_home]
                    )
                    <= max_sketch_distance
                )
                left, right = _deduplicate_candidate_pairs(
                    cell, left[mask], right[mask] + n_home, ids[tile], cells[tile]
                )
                if len(left):
                    np.add.at(
                        match_counts[tile],
                        np.append(left, right),
                        copies[tile][np.append(right, left)],
                    )
                    root_ids[tile] = first_ids[tile][
                        _union_find(len(unit_vectors), left, right)
                    ]
            matches = pa.record_batch(
                {
                    "id": ids,
                    "first_id": first_ids,
                    "link": root_ids,
                    "linked_rows": match_counts,
                }
            )
            yield matches.filter(match_counts > 0)

    verified = (
        _build_tiles(candidates, distinct.drop("shared_digest", "scope"), tile_side)
        .mapInArrow(
            verify_cosines, "id long, first_id long, link long, linked_rows long"
        )
        .checkpoint()
    )
    components = connected_components(
        verified.select(F.col("first_id").alias("id"), "link")
    )
    groups = (
        distinct.select("id", "first_id", "copies", "shared_digest")
        .join(
            verified.groupBy("id").agg(F.sum("linked_rows").alias("linked_rows")),
            "id",
            "left",
        )
        .join(components.withColumnRenamed("id", "first_id"), "first_id", "left")
    )
    component_id = F.coalesce("component_id", "first_id", "vec_id")
    return keyed_embeddings.join(
        groups, F.col("digest") == F.col("shared_digest"), "left"
    ).select(
        "vec_id",
        (
            F.coalesce(F.col("copies") - 1, F.lit(0))
            + F.coalesce("linked_rows", F.lit(0))
        ).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _filter_probes_by_sketch(probes: DataFrame, max_distance: int) -> DataFrame:
    """Drop probes that collide with no ``sketch`` within ``max_distance`` bits of their own, and materialise the rest.

    Two probes collide if they share a ``cell`` that is the ``home`` cell of either. To avoid skew, all probes of hot
    cells bypass the filter and are split into tiles later. Misclassifying a cell costs time but never loses a pair.
    """
    spark = probes.sparkSession
    scratch_dir = create_scratch_folder(spark)
    counts = (
        probes.filter(F.pmod(F.xxhash64("id"), F.lit(HOT_CELL_SAMPLING_FACTOR)) == 0)
        .groupBy("cell")
        .count()
    )
    # Materialise the hot cells so Spark knows the table size and broadcasts it only if it is small.
    counts.filter(
        F.col("count") * HOT_CELL_SAMPLING_FACTOR >= HOT_CELL_THRESHOLD
    ).write.parquet(f"{scratch_dir}/crowded")
    hot_cells = spark.read.schema("cell long").parquet(f"{scratch_dir}/crowded")

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = batch["cell"].to_numpy()
            is_home = batch["home"].to_numpy(zero_copy_only=False)
            sketches = batch["sketch"].to_numpy().view(np.uint64)
            cell_starts = np.searchsorted(cells, cells)
            cell_sizes = np.searchsorted(cells, cells, "right") - cell_starts
            # The first and last cells may span batch boundaries, so keep all their probes.
            keep_mask = (cells == cells[0]) | (cells == cells[-1])
            # Compare each probe with the others in its cell, cyclically, until one matches or all have been checked.
            pending, step = np.arange(len(batch)), 1
            while len(
                pending := pending[~keep_mask[pending] & (cell_sizes[pending] > step)]
            ):
                others = (
                    cell_starts[pending]
                    + (pending - cell_starts[pending] + step) % cell_sizes[pending]
                )
                is_similar = (
                    np.bitwise_count(sketches[pending] ^ sketches[others])
                    <= max_distance
                )
                keep_mask[pending] = is_similar & (is_home[pending] | is_home[others])
                step += 1
            yield batch.filter(keep_mask)

    # Partitioning by the join key itself would prevent Spark from splitting skewed join partitions at hot cells.
    candidates = (
        probes.join(hot_cells, "cell", "left_anti")
        .repartition(F.hash("cell"))
        .sortWithinPartitions("cell")
        .mapInArrow(filter_batches, probes.schema)
        .unionByName(probes.join(hot_cells, "cell", "left_semi"))
        .drop("sketch")
    )
    candidates.write.parquet(f"{scratch_dir}/promising")
    return spark.read.schema(candidates.schema).parquet(f"{scratch_dir}/promising")


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row in double precision, scaling by its largest magnitude first to avoid overflow."""
    scaled = vectors.astype(np.float64) / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def _compute_cells_and_sketches(
    vectors: np.ndarray, cell_width: float, tables: int, n_lattices: int, n_probes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home and nearest neighbouring cell ids in every hash table, and its sketch.

    A cell id is a random linear hash of its lattice points, so a neighbour's id differs by a precomputed delta.
    """
    rng = np.random.default_rng(0)
    projection = (
        rng.standard_normal((vectors.shape[1], tables * n_lattices * 8)) / cell_width
    )
    shift = rng.uniform(0, 2, (tables, n_lattices, 8))
    weights = rng.integers(-(1 << 63), 1 << 63, (tables, n_lattices, 8))
    table_salts = rng.integers(-(1 << 63), 1 << 63, tables)
    root_deltas = (weights @ (2 * E8_ROOTS.T).astype(np.int64)).reshape(1, tables, -1)
    hyperplanes = np.random.default_rng(1).standard_normal(
        (vectors.shape[1], SKETCH_BITS)
    )

    cells = np.empty((len(vectors), tables, 1 + n_probes), np.int64)
    sketches = np.empty(len(vectors), np.int64)
    for start in range(0, len(vectors), VECTORS_PER_BATCH):
        batch = slice(start, start + VECTORS_PER_BATCH)
        unit_vectors = _normalize_vectors(vectors[batch])
        sketches[batch] = np.packbits(unit_vectors @ hyperplanes > 0).view(np.int64)
        points = (unit_vectors @ projection).reshape(-1, tables, n_lattices, 8) + shift
        nearest = nearest_e8_points(points)
        cells[batch] = (
            ((2 * nearest).astype(np.int64) * weights).sum(axis=(2, 3)) + table_salts
        )[..., None]
        face_scores = ((points - nearest).reshape(-1, 8) @ E8_ROOTS.T).reshape(
            len(points), tables, -1
        )
        for probe in range(1, 1 + n_probes):
            face = face_scores.argmax(axis=2, keepdims=True)
            cells[batch, :, probe] += np.take_along_axis(root_deltas, face, axis=2)[
                ..., 0
            ]
            np.put_along_axis(face_scores, face, -np.inf, axis=2)
    return cells.reshape(len(vectors), -1), sketches


def nearest_e8_points(points: np.ndarray) -> np.ndarray:
    """Return the nearest E8 points: all integers or all half-integers, with an even sum (Conway and Sloane, 1982)."""
    candidates = []
    for coset in (0.0, 0.5):
        rounded = np.rint(points - coset)
        error = points - coset - rounded
        is_max_error = np.abs(error).argmax(axis=-1, keepdims=True) == np.arange(8)
        has_odd_sum = rounded.sum(axis=-1, keepdims=True) % 2 != 0
        candidates.append(
            rounded + coset + (is_max_error & has_odd_sum) * np.where(error < 0, -1, 1)
        )
    int_sq_dist, half_sq_dist = (
        ((points - candidate) ** 2).sum(axis=-1, keepdims=True)
        for candidate in candidates
    )
    return np.where(int_sq_dist <= half_sq_dist, *candidates)


def _deduplicate_candidate_pairs(
    cell: int,
    home_idx: np.ndarray,
    probe_idx: np.ndarray,
    ids: np.ndarray,
    cells: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Keep pairs whose first collision is in ``cell``, preferring the earliest table, then the smaller id's home."""
    current_table = int(np.argmax(cells[0, :, 0] == cell))
    is_redundant = ids[home_idx] == ids[probe_idx]
    for table in range(current_table + 1):
        home_idx = home_idx[~is_redundant]
        probe_idx = probe_idx[~is_redundant]
        if not len(home_idx):
            return home_idx, probe_idx
        is_redundant = (cells[home_idx, table] == cells[probe_idx, table, :1]).any(
            axis=1
        )
        if table < current_table:
            is_redundant |= (cells[probe_idx, table] == cells[home_idx, table, :1]).any(
                axis=1
            )
        else:
            is_redundant &= ids[probe_idx] < ids[home_idx]
    return home_idx[~is_redundant], probe_idx[~is_redundant]


def _build_tiles(probes: DataFrame, items: DataFrame, tile_side: int) -> DataFrame:
    """Group ``items`` into tiles so that each (home item, probe) pair of a cell appears in exactly one tile.

    ``probes`` has ``cell``, ``home`` and the item's ``id``; a home item also counts as a probe. Each tile has its
    ``cell`` and a list of ``members``, of which the first ``homes`` are home items. Cells with no candidate pairs are
    dropped before the item columns are joined, and a hot cell is split into a grid of tiles distributed across tasks.
    """
    grids = (
        probes.groupBy("cell")
        .agg(F.count_if("home").alias("homes"), F.count("*").alias("visitors"))
        .filter((F.col("homes") > 0) & (F.col("visitors") > 1))
        .select(
            "cell",
            F.ceil(F.col("homes") / tile_side).alias("rows"),
            F.ceil(F.col("visitors") / tile_side).alias("columns"),
        )
        .checkpoint()
    )
    item_row = F.pmod(F.xxhash64("id"), "rows")
    item_column = F.pmod(F.xxhash64("id"), "columns")
    probe_tiles = F.transform(
        F.sequence(F.lit(0), F.col("rows") - 1),
        lambda row: F.struct(
            (row * F.col("columns") + item_column).alias("tile"),
            F.lit(False).alias("hosting"),
        ),
    )
    home_tiles = F.transform(
        F.sequence(F.lit(0), F.col("columns") - 1),
        lambda column: F.struct(
            (item_row * F.col("columns") + column).alias("tile"),
            F.lit(True).alias("hosting"),
        ),
    )
    member = F.struct(*items.columns)
    return (
        probes.join(grids, "cell")
        .join(items, "id")
        .select(
            "*",
            F.inline(
                F.when(F.col("home"), F.concat(home_tiles, probe_tiles)).otherwise(
                    probe_tiles
                )
            ),
        )
        .repartition("cell", "tile")
        .groupBy("cell", "tile")
        .agg(
            F.count_if("hosting").alias("homes"),
            F.concat(
                F.collect_list(F.when(F.col("hosting"), member)),
                F.collect_list(F.when(~F.col("hosting"), member)),
            ).alias("members"),
        )
    )


def _iter_tile_slices(tiles: pa.RecordBatch) -> Iterator[tuple[slice, int]]:
    """Yield each tile's slice of the batch's flattened members, and its number of home items."""
    start = 0
    for size, n_home in zip(
        tiles["members"].value_lengths().to_pylist(), tiles["homes"].to_pylist()
    ):
        yield slice(start, start + size), n_home
        start += size


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node of the (``id``, ``link``) edges to the smallest id in its component, omitting those root nodes.

    Alternates large-star and small-star steps (Kiveris et al., 2014). The small-star step runs union-find over all
    edges buffered in a task, which takes fewer iterations and emits one edge per node and task, regardless of node
    degree. The edges of each iteration are materialised, so a lost executor costs at most one iteration.
    """
    spark = edges.sparkSession
    schema = "id long, link long"
    scratch_dir = create_scratch_folder(spark)

    def contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edge_buffer = np.empty((2, 0), np.int64)
        for batch in batches:
            edge_buffer = np.hstack(
                [edge_buffer, [batch["id"].to_numpy(), batch["link"].to_numpy()]]
            )
            if edge_buffer.shape[1] >= EDGES_PER_BATCH:
                yield _build_star_edges(*edge_buffer)
                edge_buffer = edge_buffer[:, :0]
        yield _build_star_edges(*edge_buffer)

    for iteration in count():
        edges.repartition("id").mapInArrow(contract_edges, schema).write.parquet(
            f"{scratch_dir}/{iteration}"
        )
        star_edges = spark.read.schema(schema).parquet(f"{scratch_dir}/{iteration}")
        # Checkpointing gives the join a plain shuffle on both sides, so Spark can split skew from high-degree nodes.
        parents = (
            star_edges.groupBy("id")
            .agg(
                F.min("link").alias("parent"),
                (F.min("link") != F.max("link")).alias("torn"),
            )
            .withColumnRenamed("id", "link")
            .checkpoint()
        )
        if (
            parents.filter(F.col("torn")).count() == 0
            and star_edges.join(parents, "link", "left_semi").count() == 0
        ):
            return parents.select(
                F.col("link").alias("id"), F.col("parent").alias("component_id")
            )
        parent_edges = star_edges.join(parents, "link", "left").select(
            "id", F.coalesce("parent", "link").alias("link")
        )
        edges = parent_edges.mapInArrow(contract_edges, schema)


def _build_star_edges(src_ids: np.ndarray, dst_ids: np.ndarray) -> pa.RecordBatch:
    """Convert each connected component to a star, with an edge from every other node to its smallest node."""
    nodes, endpoints = np.unique(np.append(src_ids, dst_ids), return_inverse=True)
    roots = nodes[
        _union_find(len(nodes), endpoints[: len(src_ids)], endpoints[len(src_ids) :])
    ]
    return pa.record_batch({"id": nodes, "link": roots}).filter(nodes != roots)


def _union_find(n_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the smallest node in each node's connected component, for nodes numbered from zero."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return roots
