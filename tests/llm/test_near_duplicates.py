import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerstar.llm import near_duplicates
from ledgerstar.llm.near_duplicates import (
    E8_ROOTS,
    connected_components,
    document_simhash_groups,
    embedding_lattice_groups,
    lattice_groups,
    nearest_e8_points,
    simhash_groups,
)

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int, cells string"


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [
            xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def find_connected_components(ids, adjacency):
    """Return each node's component ID by propagating the minimum ID over the adjacency matrix until convergence."""
    labels = np.array(ids)
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        != labels
    ).any():
        labels = min_labels
    return labels.tolist()


def reference_simhash_groups(texts, max_distance=3):
    hashes = np.array(
        [reference_fingerprint(text) for text in texts.values()], np.uint64
    )
    components = find_connected_components(
        list(texts), np.bitwise_count(hashes[:, None] ^ hashes) <= max_distance
    )
    return sorted(
        zip(
            texts,
            (f"{fingerprint:016x}" for fingerprint in hashes.tolist()),
            components,
        )
    )


def collect_groups(df):
    return sorted(
        map(tuple, df.select("doc_id", "fingerprint", "component_id").collect())
    )


def test_simhash_groups_match_brute_force_on_sample(spark, sample_dir, sample_texts):
    assert collect_groups(
        document_simhash_groups(spark, sample_dir)
    ) == reference_simhash_groups(sample_texts)


@pytest.mark.parametrize("max_distance", [3, 4])
def test_tiled_simhash_matches_brute_force_on_incrementally_edited_texts(
    make_documents, max_distance
):
    rng, texts = random.Random(1), {}
    words = [f"w{i}" for i in range(150)]
    for doc_id in rng.sample(range(-200, 200), 300):
        words[rng.randrange(len(words))] = f"v{rng.random()}"
        texts[doc_id] = " ".join(words)
    expected = reference_simhash_groups(texts, max_distance)
    assert 5 < len({row[2] for row in expected}) < 200
    assert (
        collect_groups(
            simhash_groups(make_documents(texts.items()), 3, max_distance, tile_side=3)
        )
        == expected
    )


def test_simhash_handles_edge_case_rows(make_documents):
    long_text = " ".join(map(str, range(70_000)))
    texts = {
        1: None,
        2: "",
        3: " \n",
        4: "One",
        5: "oNE",
        6: "É two",
        7: "é two",
        8: long_text,
        9: "a\xa0b\x0bc",
    }
    rows = simhash_groups(
        make_documents([*texts.items(), (4, "One"), (None, "one")])
    ).collect()
    rows_with_ids = sorted(
        (row.doc_id, row.fingerprint, row.component_id) for row in rows if row.doc_id
    )
    expected = reference_simhash_groups(texts)
    assert rows_with_ids == sorted([*expected, expected[3]])
    assert [(row.component_id, row.kept) for row in rows if row.doc_id is None] == [
        (None, True)
    ]
    assert simhash_groups(make_documents([])).isEmpty()


def test_connected_components_converge_on_long_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(1000), 120)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, node) for node in range(2000, 2300)),
        (7000, 7000),
    ]
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    actual = dict(
        connected_components(
            session.createDataFrame(edges, "id long, link long")
        ).collect()
    )
    assert actual == {node: min(chain) for node in sorted(chain)[1:]} | dict.fromkeys(
        [*range(2001, 2300), 5000], 2000
    )


def test_skewed_cell_is_split_into_small_tiles_covering_each_pair_once(spark):
    items_df = spark.range(300)
    probes_df = items_df.select(
        F.lit(1).alias("cell"), (F.col("id") % 3 == 0).alias("home"), "id"
    )
    tiles = near_duplicates._build_tiles(probes_df, items_df, tile_side=20).collect()
    pair_counts = Counter(
        (a.id, b.id)
        for tile in tiles
        for a in tile.members[: tile.homes]
        for b in tile.members[tile.homes :]
    )
    assert max(len(tile.members) for tile in tiles) < 70
    assert len(pair_counts) == 100 * 300 and set(pair_counts.values()) == {1}


def test_e8_decoding_returns_nearest_lattice_points():
    points = np.random.default_rng(3).normal(0, 3, (2000, 8))
    nearest = nearest_e8_points(points)
    assert len(E8_ROOTS) == 240 and (nearest.sum(axis=1) % 2 == 0).all()
    assert (
        np.isin(nearest % 1, [0, 0.5]).all()
        and (np.ptp(nearest % 1, axis=1) == 0).all()
    )
    assert ((points - nearest) @ E8_ROOTS.T).max() <= 1 + 1e-9


@pytest.mark.parametrize("batch_rows", [7, 10_000])
def test_sketch_filter_keeps_matching_probes_and_all_probes_in_skewed_cell(
    spark, batch_rows
):
    rng = random.Random(6)
    probes = [
        (rng.randrange(400), rng.random() < 0.25, probe_id, rng.getrandbits(12))
        for probe_id in range(2000)
    ]
    required = {
        probe_id
        for cell, home, probe_id, sketch in probes
        for other in probes
        if cell == other[0]
        and (home or other[1])
        and probe_id != other[2]
        and (sketch ^ other[3]).bit_count() <= 3
    }
    skewed_probes = [(200, False, probe_id, -1) for probe_id in range(2000, 10_000)]
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    df = session.createDataFrame(
        probes + skewed_probes, "cell long, home boolean, id long, sketch long"
    )
    retained = Counter(
        row.id
        for row in near_duplicates._filter_probes_by_sketch(
            df, max_distance=3
        ).collect()
    )
    assert (
        required
        and retained.keys() >= required | set(range(2000, 10_000))
        and set(retained.values()) == {1}
    )
    assert (
        batch_rows < len(probes)
        or len(retained) < len(required) + len(skewed_probes) + 120
    )


def test_links_pairs_just_above_similarity_threshold_and_none_below(spark):
    rng, rows = np.random.default_rng(4), []
    for pair in range(1200):
        cosine = 0.9801 if pair < 1000 else 0.9799
        first, orthogonal = np.linalg.qr(rng.normal(size=(64, 2)))[0].T
        second = 7 * (cosine * first + (1 - cosine**2) ** 0.5 * orthogonal)
        rows += [
            (2 * pair, first.tolist(), 0, ""),
            (2 * pair + 1, second.tolist(), 0, ""),
        ]
    n_links = dict(
        lattice_groups(spark.createDataFrame(rows, EMBEDDINGS_SCHEMA))
        .select("vec_id", "n_links")
        .collect()
    )
    assert set(n_links.values()) == {0, 1}
    assert sum(n_links[vec_id] for vec_id in range(2000)) / 2000 > 0.98
    assert sum(n_links[vec_id] for vec_id in range(2000, 2400)) == 0


def test_links_in_dense_clusters_are_counted_exactly_once(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(4, 32))[rng.integers(4, size=200)] + rng.normal(
        0, 0.13, (200, 32)
    )
    vectors = np.vstack([vectors, vectors[rng.integers(10, size=60)]])
    labels = rng.integers(2, size=260)
    ids = rng.permutation(260).tolist()
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = find_connected_components(ids, adjacency)
    expected = sorted(
        zip(
            ids,
            (adjacency.sum(axis=1) - 1).tolist(),
            components,
            np.equal(ids, components).tolist(),
        )
    )

    df = spark.createDataFrame(
        list(zip(ids, vectors.tolist(), labels.tolist(), [""] * 260)), EMBEDDINGS_SCHEMA
    )
    assert (
        sorted(
            map(
                tuple,
                lattice_groups(df, within="label", tables=40, tile_side=8).collect(),
            )
        )
        == expected
    )


def test_invalid_and_incomparable_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [
        (10 + 2 * i + copy, vector, 0, "")
        for i, vector in enumerate(invalid_vectors)
        for copy in (0, 1)
    ]
    rows += [
        (1, [1e200, 2e200], 0, ""),
        (2, [1e-200, 2e-200], 0, ""),
        (2, [1e-200, 2e-200], 0, ""),
    ]
    rows += [
        (3, [1.0, 2.0], None, ""),
        (4, [1.0, 2.0], None, ""),
        (5, [1.0, 2.0], 1, ""),
        (6, [1.0, 2.0, 0.0], 0, ""),
    ]
    df = lattice_groups(
        spark.createDataFrame([*rows, (None, [1.0, 2.0], 0, "")], EMBEDDINGS_SCHEMA),
        within="label",
    )
    singletons = [
        (vec_id, 0, vec_id, True) for vec_id in [None, 3, 4, 5, 6, *range(10, 22)]
    ]
    assert Counter(map(tuple, df.collect())) == Counter(
        [(1, 2, 1, True), (2, 2, 1, False), (2, 2, 1, False), *singletons]
    )
    assert lattice_groups(spark.createDataFrame([], EMBEDDINGS_SCHEMA)).isEmpty()


def test_returns_one_row_per_embedding_with_adaptive_execution_disabled(
    spark, sample_dir
):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    result_df = embedding_lattice_groups(session, sample_dir)
    assert result_df.dtypes == [
        ("vec_id", "bigint"),
        ("n_links", "bigint"),
        ("component_id", "bigint"),
        ("kept", "boolean"),
    ]
    assert (
        result_df.count()
        == spark.read.parquet(f"{sample_dir}/embeddings.parquet").count()
    )


def test_lattice_job_with_defaults_matches_brute_force_on_near_duplicates(
    spark, tmp_path
):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(300, 64))[rng.integers(300, size=600)] + rng.normal(
        0, 0.07, (600, 64)
    )
    labels = rng.integers(2, size=600)
    ids = list(range(600))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = find_connected_components(ids, adjacency)
    expected = list(
        zip(
            ids,
            (adjacency.sum(axis=1) - 1).tolist(),
            components,
            np.equal(ids, components).tolist(),
        )
    )

    df = spark.createDataFrame(
        list(zip(ids, vectors.tolist(), labels.tolist(), [""] * 600)), EMBEDDINGS_SCHEMA
    )
    df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert (
        sorted(map(tuple, embedding_lattice_groups(spark, str(tmp_path)).collect()))
        == expected
    )
    assert adjacency.sum() > 1000
