"""Exact Jaccard similarity self-join of shingle sets, using partition-based candidate generation.

Two similar sets differ in at most H shingles. If the shingles are hash-partitioned into *segments*
and H + 1 *credits* are allocated across them, then by the pigeonhole principle some segment has
fewer differences than credits. With one credit the subsets are equal; with two they are equal up to
one deletion (Deng, Li, Wen and Feng, "An efficient partition based method for exact set similarity
joins", 2015).

1. Sets are indexed by size band. The index holds each segment's subset and, for *deep* segments,
   every single-deletion variant. A set probes its own band and any lower band that could match.
2. A probing set can allocate one credit per segment and two per deep segment, which is more than it
   needs. It skips the probes that would generate the most candidates, such as those on boilerplate.
3. Candidate pairs are never materialized. The sets in an index entry and the sets that probe it
   form a candidate group (``circle``) keyed by the entry's smallest id, so each text is shuffled
   about once, regardless of how many entries it shares.
4. Groups are verified in tiles of bounded size, which emit only a spanning forest. A multi-tile
   group is first verified within each tile, then across tiles only for the sets outside its largest
   component. A large group of near-duplicates therefore takes linear work and loses no connectivity.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from innclime.llm.arrays import group_offsets, label_components
from innclime.llm.batches import (
    map_chunks,
    map_groups,
    find_duplicate_key_rows,
    sanitized_text,
)
from innclime.llm.identity import wrap_documents, unwrap_documents
from innclime.llm.segments import (
    PROFILE_SCHEMA,
    SIGNATURE_SCHEMA,
    SLOT_FIELDS,
    Segments,
)
from innclime.llm.shingles import ShingleSets
from innclime.operators.components import with_component
from innclime.operators.joins import lookup_join, apply_bloom_filter, salted_lookup_join
from innclime.sources.folders import materialize, scratch_scope

# Minimum weight of a set when sizing tiles, which bounds the number of sets per tile.
_MIN_WEIGHT = 512


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``shingle_words`` consecutive words, split on ASCII whitespace with A-Z lowercased.
    The other two settings affect only performance: one in every ``deep_every`` segments is deep,
    and each side of a tile holds about ``shingles_per_tile`` shingles.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    deep_every: int = 16
    shingles_per_tile: int = 1 << 17

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("The threshold must lie above 0 and at most at 1")

    def components(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

        ``component_id`` is the smallest id in the connected component. A text shorter than a
        shingle counts as one shingle. Null texts and texts with no words match nothing. Rows with
        a null ``doc_id`` also match nothing and get a null component. Rows with the same id are
        treated as one node. Other columns are ignored.
        """
        segments = self._segments()
        texts = docs.select(
            F.col("doc_id").cast("bigint"), sanitized_text().alias("text")
        )
        hashed = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
        with scratch_scope() as persist_result:
            profiles = materialize(map_chunks(hashed, segments.profile, PROFILE_SCHEMA))
            nodes = profiles.filter("doc_id is not null and n_shingles > 0")
            unique_profiles = materialize(_deduplicate_profiles(nodes))
            canonical = unique_profiles.select(
                "digest", F.col("doc_id").alias("original"), "copies"
            )
            duplicated = canonical.filter("copies > 1")
            exact_duplicates = lookup_join(
                nodes, duplicated, ["digest"], ["doc_id"], size="copies"
            )

            signatures = find_duplicate_key_rows(texts, segments.sign, SIGNATURE_SCHEMA)
            candidate_groups = materialize(self._circles(signatures, unique_profiles))
            edges = self._verified(_assign_group_tiles(candidate_groups), texts)
            edges = edges.union(exact_duplicates.select("doc_id", "original"))
            components = with_component(
                profiles.select("doc_id", "n_shingles"), "doc_id", edges
            )

            if not (large_groups := candidate_groups.filter("n_tiles > 1")).isEmpty():
                tiles = self._across_tiles(
                    materialize(large_groups.join(components, "doc_id"))
                )
                cross_tile_edges = materialize(self._verified(tiles, texts))
                if not cross_tile_edges.isEmpty():
                    edges = cross_tile_edges.union(
                        components.select("doc_id", "component")
                    )
                    components = with_component(
                        components.drop("component"), "doc_id", edges
                    )
            return persist_result(
                components.withColumnRenamed("component", "component_id")
            )

    def keep_one_of_each(self, docs: DataFrame) -> DataFrame:
        """Deduplicate documents, keeping the row with the smallest id in each component unchanged.

        Rows sharing that id are kept once per distinct text. All rows with a null id are kept.
        """
        canonical = self.components(docs).filter("doc_id = component_id")
        rank = F.row_number().over(
            Window.partitionBy("doc_id", "checksum").orderBy("doc_id")
        )
        ranked = (
            wrap_documents(docs)
            .join(canonical, "doc_id", "semi")
            .withColumn("rank", rank)
        )
        return unwrap_documents(ranked.filter("rank = 1")).union(
            docs.filter("doc_id is null")
        )

    def _circles(self, signatures: DataFrame, unique_profiles: DataFrame) -> DataFrame:
        """Return the members of each candidate group, with ``n_tiles`` and a ``probes`` flag."""
        entries = signatures.join(unique_profiles, "doc_id").selectExpr(
            "*", *SLOT_FIELDS
        )
        entries = entries.withColumn(
            "spare", F.get("spare_credits", F.col("depth").cast("int"))
        )
        entries = materialize(entries.drop("slot", "digest", "copies", "spare_credits"))
        index = entries.filter("depth = 0")
        join_keys = ["key", "is_deletion"]
        key_stats = index.groupBy(*join_keys).agg(
            F.count("*").alias("n"), F.min("doc_id").alias("circle")
        )
        key_stats = materialize(key_stats)
        probe_stats = salted_lookup_join(
            self._probes(entries), key_stats, join_keys, ["doc_id"], "left", "n"
        )
        probes = materialize(
            _select_cheapest_probes(probe_stats).select(
                *join_keys, "circle", "n", "doc_id", "weight"
            )
        )

        probed_keys = materialize(probes.select(*join_keys, "circle", "n").distinct())
        matches = salted_lookup_join(
            index, probed_keys, join_keys, ["doc_id"], size="n"
        )
        member_cols = "circle", "doc_id", "weight"
        candidates = probes.select(*member_cols, F.lit(True).alias("probes"))
        candidates = candidates.union(matches.select(*member_cols, F.lit(False)))
        members = materialize(
            candidates.groupBy(*member_cols).agg(F.max("probes").alias("probes"))
        )
        tile_counts = members.groupBy("circle").agg(
            self._n_tiles(F.col("weight")).alias("n_tiles")
        )
        return lookup_join(members, tile_counts, ["circle"], ["doc_id"])

    def _probes(self, entries: DataFrame) -> DataFrame:
        """Generate the index lookups for the first and second ``credit`` of each segment."""
        is_full_subset = ~F.col("is_deletion")
        is_deep = F.col("segment") % self.deep_every == 0
        for_deletions = F.when(
            is_full_subset & is_deep, F.lit([False, True])
        ).otherwise(F.lit([False]))
        lookups = entries.withColumn("for_deletions", F.explode(for_deletions))
        is_exact = is_full_subset & ~F.col("for_deletions")
        return lookups.withColumns(
            {
                "credit": F.when(is_exact, 1).otherwise(2),
                "finds_itself": (is_exact & (F.col("depth") == 0)).cast("int"),
                "is_deletion": F.col("for_deletions"),
            }
        )

    def _across_tiles(self, members: DataFrame) -> DataFrame:
        """Assign tiles to all probe-member pairs except those within a group's largest component."""
        sizes = members.groupBy("circle", "component").count()
        largest = F.max(F.struct("count", "component"))["component"].alias("largest")
        with_largest = lookup_join(
            members, sizes.groupBy("circle").agg(largest), ["circle"], ["doc_id"]
        )
        sides_expr = """inline(array(
            struct(0 as part, true as is_left, probes and component != largest as belongs),
            struct(0 as part, false as is_left, true as belongs),
            struct(1 as part, true as is_left, probes and component = largest as belongs),
            struct(1 as part, false as is_left, component != largest as belongs)))"""
        sides = materialize(with_largest.selectExpr("*", sides_expr).filter("belongs"))
        grids = sides.groupBy("circle", "part").agg(
            self._n_tiles(F.when(F.col("is_left"), F.col("weight"))).alias("height"),
            self._n_tiles(F.when(~F.col("is_left"), F.col("weight"))).alias("width"),
        )
        non_empty_grids = grids.filter("height > 0 and width > 0")
        row = "pmod(xxhash64(doc_id), height)"
        column = "pmod(xxhash64(doc_id), width)"
        return lookup_join(
            sides, non_empty_grids, ["circle", "part"], ["doc_id"]
        ).selectExpr(
            "circle",
            "doc_id",
            "component as node",
            "is_left",
            "not is_left as is_right",
            f"""transform(
                if(is_left, sequence({row} * width, ({row} + 1) * width - 1),
                            sequence({column}, height * width - 1, width)),
                tile -> 2 * tile + part) as tiles""",
        )

    def _n_tiles(self, weight: Column) -> Column:
        return F.least(F.count(weight), F.ceil(F.sum(weight) / self.shingles_per_tile))

    def _verified(self, members: DataFrame, texts: DataFrame) -> DataFrame:
        """Verify the candidates in each tile and return edges connecting similar members' nodes."""
        candidate_texts = apply_bloom_filter(texts, members, ["doc_id"])
        tiled = (
            members.join(candidate_texts, "doc_id")
            .withColumn("tile", F.explode("tiles"))
            .drop("tiles")
        )
        link_tiles = partial(_link_tiles, self._segments())
        return map_groups(tiled, ["circle", "tile"], link_tiles, "a bigint, b bigint")

    def _segments(self) -> Segments:
        threshold = Fraction(self.threshold).limit_denominator(10**6)
        return Segments(threshold, self.shingle_words, self.deep_every)


def _link_tiles(
    segments: Segments, members: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Yield a spanning forest of the left-right pairs in each tile that meet the threshold."""
    numerator, denominator = segments.threshold.as_integer_ratio()
    tile_offsets = group_offsets(
        members["circle"].to_numpy(), members["tile"].to_numpy()
    )
    edges = []
    for tile in (members[start:end] for start, end in pairwise(tile_offsets)):
        sets = ShingleSets.of(tile["text"], segments.shingle_words)
        left = np.flatnonzero(tile["is_left"])
        right = np.flatnonzero(tile["is_right"])
        intersection_sizes = sets.overlaps(left, right)
        union_sizes = (
            sets.sizes()[left, None] + sets.sizes()[right] - intersection_sizes
        )
        a, b = np.nonzero(intersection_sizes * denominator >= union_sizes * numerator)
        nodes = tile["node"].to_numpy()
        edges.append(
            np.stack((nodes, nodes[label_components(len(tile), left[a], right[b])]))
        )
    a, b = np.concatenate(edges, axis=1)
    yield pa.record_batch({"a": a[a != b], "b": b[a != b]})


def _deduplicate_profiles(profiles: DataFrame) -> DataFrame:
    weight = F.greatest("n_shingles", F.lit(_MIN_WEIGHT)).alias("weight")
    return profiles.groupBy("digest", weight, "spare_credits").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
    )


def _select_cheapest_probes(probes: DataFrame) -> DataFrame:
    """Drop the costliest spare credits per set and band, and keep probes that match other sets.

    The cost of a second credit includes that of the first, so the second is always dropped earlier.
    """
    band_window = Window.partitionBy("doc_id", "depth")
    segment_window = Window.partitionBy("doc_id", "depth", "segment").orderBy("credit")
    by_cost_desc = band_window.orderBy(F.desc("price"), F.desc("credit"), "segment")
    return (
        probes.withColumn(
            "cost", F.coalesce(F.col("n") - F.col("finds_itself"), F.lit(0))
        )
        .repartition("doc_id")
        .withColumns(
            {
                "price": F.sum("cost").over(segment_window),
                "spare": F.min("spare").over(band_window),
            }
        )
        .withColumn("rank", F.dense_rank().over(by_cost_desc))
        .filter("rank > spare and cost > 0")
    )


def _assign_group_tiles(members: DataFrame) -> DataFrame:
    """Hash each member to one tile of its group, and replicate the smallest id to every tile."""
    return members.selectExpr(
        "circle",
        "doc_id",
        "doc_id as node",
        "probes as is_left",
        "true as is_right",
        """if(doc_id = circle, sequence(0, n_tiles - 1), array(pmod(xxhash64(doc_id), n_tiles)))
           as tiles""",
    )
