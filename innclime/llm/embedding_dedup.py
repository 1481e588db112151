"""Find near-duplicate embeddings with cross-polytope LSH and exact cosine similarity.

Identical vectors are hashed once. In each table, a vector is *indexed* in its home bucket and also
probes nearby buckets; each bucket compares its indexed vectors with all vectors that probe it. An
oversized bucket is split into sub-buckets (*lanes*), and each pair of lanes forms a separate tile.

A vector probes dozens of buckets, so a prefilter first shuffles only its 16-byte sketch, a few
tables at a time. The full vector is shuffled only to buckets that contain a similar sketch.

Pairs are never shuffled. A pair is counted only at its first collision, which any task can derive
from the two vectors, so tasks emit only per-vector counts and a spanning forest.
"""

from collections.abc import Callable, Iterator
from functools import partial, reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from innclime.llm.arrays import Strings, group_offsets, to_list_array, label_components
from innclime.llm.batches import configure_worker_memory, coalesce_batches, map_groups
from innclime.llm.cross_polytope import CrossPolytope, sketch_radius, probes_home_bucket
from innclime.operators.components import with_component
from innclime.operators.joins import lookup_join, apply_bloom_filter
from innclime.sources.folders import materialize, scratch_scope

# The checksum distinguishes different vectors that share an id.
_VECTOR_KEYS = ["vec_id", "checksum"]
_LINK_SUMMARY_SCHEMA = "vec_id bigint, checksum bigint, n_links bigint, root bigint"
_TILE_KEYS = ["bucket", "low", "high"]
_PAIR_BATCH_SIZE = 1 << 18
# Fraction of the false-negative budget (1 - recall) allocated to the sketch prefilter.
_SKETCH_FRACTION = 0.1
# Ratio of a lane's capacity in sketches to its capacity in full vectors.
_SKETCHES_PER_VECTOR = 2


def find_near_duplicates(
    vectors: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.99,
    n_probes: int = 4,
    vectors_per_lane: int = 256,
    tables_per_pass: int = 4,
) -> DataFrame:
    """Link rows of ``vec_id`` and ``embedding`` whose cosine similarity meets the threshold.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs
    with higher probability; pairs below it are never linked. Each row gets ``n_links``, a
    ``component_id`` (the smallest id in its connected component) and ``kept``, which is true if it
    has that id. ``tables_per_pass`` limits how many sketches are on disk at once and does not
    affect the result.

    A vector is never linked if it is null, empty or all zeros, contains a null or non-finite value,
    or has a null id. A row with a null id gets a null component and is kept. Vectors of different
    lengths are not linked. Duplicate rows link to each other, and rows that share an id share a
    component. Other columns are ignored.
    """
    configure_worker_memory(vectors.sparkSession)
    is_valid = F.expr("""vec_id is not null and exists(embedding, x -> x != 0)
           and forall(embedding, x -> abs(x) < double('inf'))""")
    digest = F.when(is_valid, F.unhex(F.sha2(F.col("embedding").cast("string"), 256)))
    rows = vectors.select(
        F.col("vec_id").cast("bigint"), "embedding", digest.alias("digest")
    )
    with scratch_scope() as persist_result:
        rows = materialize(rows)
        valid_rows = rows.filter("digest is not null")
        distinct = materialize(_deduplicate_vectors(valid_rows))
        n_vectors, dimension = distinct.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        sketch_miss_prob = _SKETCH_FRACTION * (1 - recall)
        family = CrossPolytope.sized_for(
            n_vectors, dimension or 1, threshold, recall + sketch_miss_prob, n_probes
        )
        radius = sketch_radius(threshold, sketch_miss_prob)
        per_lane = _SKETCHES_PER_VECTOR * vectors_per_lane
        prefilter = partial(_prefilter_by_sketch, distinct, family, radius, per_lane)
        pass_starts = range(0, family.n_tables, tables_per_pass)
        probes = reduce(
            DataFrame.union,
            (prefilter(slice(n, n + tables_per_pass)) for n in pass_starts),
        )

        tiles = _assign_tiles(
            _expand_candidates(distinct.drop("digest"), probes, family),
            vectors_per_lane,
        )
        link_tiles = partial(_link_tiles, family, threshold)
        link_summaries = materialize(
            map_groups(tiles, _TILE_KEYS, link_tiles, _LINK_SUMMARY_SCHEMA)
        )
        link_counts = link_summaries.groupBy(*_VECTOR_KEYS).agg(
            F.sum("n_links").alias("n_links")
        )
        linked = distinct.drop("embedding").join(link_counts, _VECTOR_KEYS, "left")
        components = with_component(
            linked, "vec_id", link_summaries.select("vec_id", "root")
        )

        digest_results = materialize(components.drop(*_VECTOR_KEYS))
        labeled_rows = lookup_join(
            valid_rows, digest_results, ["digest"], ["vec_id"], size="copies"
        ).selectExpr(
            "vec_id",
            "coalesce(n_links, 0) + copies - 1 as n_links",
            "component as component_id",
        )
        all_rows = labeled_rows.union(
            rows.filter("digest is null").selectExpr("vec_id", "0L", "vec_id")
        )
        return persist_result(
            all_rows.withColumn("kept", F.expr("vec_id <=> component_id"))
        )


def _deduplicate_vectors(rows: DataFrame) -> DataFrame:
    return rows.groupBy("digest", F.xxhash64("digest").alias("checksum")).agg(
        F.min("vec_id").alias("vec_id"),
        F.count("*").alias("copies"),
        F.first("embedding").alias("embedding"),
    )


def _prefilter_by_sketch(
    vectors: DataFrame, family: CrossPolytope, radius: int, per_lane: int, tables: slice
) -> DataFrame:
    """Return each ``checksum`` and ``probe`` in ``tables`` whose bucket has a similar sketch."""

    @F.arrow_udf("binary")
    def compute_sketches(embeddings: pa.Array) -> pa.Array:
        signs = family.sketches(_to_scaled_matrix(embeddings, family.width))
        return Strings(
            signs.ravel(), np.arange(len(signs) + 1) * signs.shape[1]
        ).to_arrow()

    columns = compute_sketches("embedding").alias("sketch"), _buckets(
        family, tables
    ).alias("buckets")
    with scratch_scope() as persist_result:
        hashed = materialize(vectors.select("checksum", *columns))
        bucket_rows = hashed.selectExpr(
            "checksum", "sketch", "posexplode(buckets) as (probe, bucket)"
        )
        compare = partial(_prefilter_tiles, family.n_probes, radius)
        hits = map_groups(
            _assign_tiles(bucket_rows, per_lane),
            _TILE_KEYS,
            compare,
            "checksum bigint, probe int",
        )
        return persist_result(
            hits.withColumn("probe", F.col("probe") + tables.start * family.n_probes)
        )


def _prefilter_tiles(
    n_probes: int, radius: int, rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    sketch_words = (
        Strings.of(rows["sketch"]).data.view(np.uint64).reshape(len(rows), -1).T
    )

    def are_close(indexed_rows: np.ndarray, tile_rows: slice) -> np.ndarray:
        differences = (
            word[indexed_rows, None] ^ word[tile_rows] for word in sketch_words
        )
        return sum(map(np.bitwise_count, differences)) <= radius

    has_match = np.zeros(len(rows), bool)
    for pairs in _find_close_pairs(
        rows, rows["probe"].to_numpy() % n_probes == 0, are_close
    ):
        for endpoints in pairs.columns:
            has_match[endpoints.to_numpy()] = True
    yield rows.select(["checksum", "probe"]).filter(has_match)


def _expand_candidates(
    vectors: DataFrame, probes: DataFrame, family: CrossPolytope
) -> DataFrame:
    """Explode each vector to one row per ``probe`` of its ``checksum``, with that ``bucket``."""
    probe_sets = materialize(
        probes.groupBy("checksum").agg(F.collect_set("probe").alias("probes"))
    )
    candidates = apply_bloom_filter(vectors, probe_sets, ["checksum"]).join(
        probe_sets, "checksum"
    )
    hashed = materialize(candidates.withColumn("buckets", _buckets(family)))
    exploded = hashed.withColumn("probe", F.explode("probes"))
    return exploded.selectExpr(*vectors.columns, "probe", "buckets[probe] as bucket")


def _buckets(family: CrossPolytope, tables: slice = slice(None)) -> Column:
    """Hash ``embedding`` to buckets by table and probe. Vectors of different lengths share none."""

    @F.arrow_udf("array<bigint>")
    def compute_buckets(embeddings: pa.Array) -> pa.Array:
        keys = family.buckets(_to_scaled_matrix(embeddings, family.width), tables)
        keys ^= embeddings.value_lengths().to_numpy()[:, None, None]
        return to_list_array(keys.ravel(), np.arange(len(keys) + 1) * keys[0].size)

    return compute_buckets("embedding")


def _assign_tiles(bucket_rows: DataFrame, per_lane: int) -> DataFrame:
    """Assign each row a lane in its bucket and replicate it to every tile that uses that lane."""
    oversized = materialize(
        bucket_rows.groupBy("bucket").count().filter(F.col("count") > per_lane)
    )
    with_counts = lookup_join(
        bucket_rows, oversized, ["bucket"], ["checksum"], "left", size="count"
    )
    n_lanes = F.coalesce(F.ceil(F.col("count") / per_lane), F.lit(1))
    replicated = with_counts.select(
        *bucket_rows.columns,
        F.pmod("checksum", n_lanes).alias("lane"),
        F.explode(F.sequence(F.lit(0), n_lanes - 1)).alias("other"),
    )
    tile_cols = {"low": F.least("lane", "other"), "high": F.greatest("lane", "other")}
    return replicated.withColumns(tile_cols).drop("other")


def _link_tiles(
    family: CrossPolytope, threshold: float, rows: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield per-vector link counts and local component roots for pairs that first collide here."""
    vectors = _to_scaled_matrix(rows["embedding"], family.width)
    table, probe = np.divmod(rows["probe"].to_numpy(), family.n_probes)
    checksums = rows["checksum"].to_numpy()
    copies = rows["copies"].to_numpy()
    norms = np.linalg.norm(vectors, axis=1)

    def are_close(indexed_rows: np.ndarray, tile_rows: slice) -> np.ndarray:
        dot_products = vectors[indexed_rows] @ vectors[tile_rows].T
        return (
            dot_products / (norms[indexed_rows, None] * norms[tile_rows]) >= threshold
        )

    for pairs in coalesce_batches(
        _find_close_pairs(rows, probe == 0, are_close), _PAIR_BATCH_SIZE
    ):
        indexed, query = (column.to_numpy() for column in pairs.columns)
        paired_rows = np.union1d(indexed, query)
        buckets = np.zeros((len(rows), family.n_tables, family.n_probes), np.int64)
        buckets[paired_rows] = family.buckets(vectors[paired_rows])
        for table_id in range(family.n_tables):
            indexed_keys = buckets[indexed, table_id]
            query_keys = buckets[query, table_id]
            forward_hit = probes_home_bucket(query_keys, indexed_keys)
            reverse_hit = probes_home_bucket(indexed_keys, query_keys)
            collided_earlier = (table[indexed] > table_id) & (forward_hit | reverse_hit)
            loses_tiebreak = (table[indexed] == table_id) & (
                checksums[indexed] > checksums[query]
            )
            is_first_collision = ~collided_earlier & ~(reverse_hit & loses_tiebreak)
            indexed = indexed[is_first_collision]
            query = query[is_first_collision]

        endpoints = np.append(indexed, query)
        neighbors = np.append(query, indexed)
        n_links = np.bincount(endpoints, copies[neighbors], len(rows)).astype(np.int64)
        roots = rows["vec_id"].take(label_components(len(rows), indexed, query))
        summary = rows.select(_VECTOR_KEYS).append_column("n_links", pa.array(n_links))
        yield summary.append_column("root", roots).filter(n_links > 0)


def _find_close_pairs(
    rows: pa.RecordBatch,
    is_indexed: np.ndarray,
    are_close: Callable[[np.ndarray, slice], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Yield each tile's close pairs of an indexed row (``resident``) and another (``visitor``)."""
    bucket, low, high, lane = (rows[name].to_numpy() for name in (*_TILE_KEYS, "lane"))
    for start, end in pairwise(group_offsets(bucket, low, high).tolist()):
        if end - start < 2 or not len(
            indexed_rows := start + is_indexed[start:end].nonzero()[0]
        ):
            continue
        a, b = are_close(indexed_rows, slice(start, end)).nonzero()
        a, b = indexed_rows[a], start + b
        belongs_to_tile = a != b if low[start] == high[start] else lane[a] != lane[b]
        if belongs_to_tile.any():
            yield pa.record_batch(
                {"resident": a[belongs_to_tile], "visitor": b[belongs_to_tile]}
            )


def _to_scaled_matrix(embeddings: pa.ListArray, width: int) -> np.ndarray:
    """Return a zero-padded float64 matrix, scaling each row by a power of 2 to avoid overflow."""
    matrix = np.zeros((len(embeddings), width))
    lengths = embeddings.value_lengths().to_numpy()
    matrix[np.arange(width) < lengths[:, None]] = embeddings.flatten().to_numpy()
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)
