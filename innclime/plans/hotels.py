"""Hotel master data jobs: upserts, version history, audits and grouping."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from innclime.functions.geohash import NO_CELL, cell_to_geohash, is_valid_coordinate
from innclime.functions.keys import normalise_text
from innclime.operators.cells import filter_to_place_cells
from innclime.operators.components import with_component
from innclime.operators.decode import decode_hotels
from innclime.operators.hotels import (
    deduplicate_hotels,
    repair_geohash,
    versions,
    with_computed_geohash,
)
from innclime.operators.joins import lookup_join
from innclime.operators.merges import align_by_key
from innclime.operators.neighbours import replicate_to_neighbours
from innclime.operators.records import first_by_key, latest_by_key
from innclime.schemas import HOTEL_ATTRIBUTES, HOTEL_COLUMNS
from innclime.sources.folders import materialize, output_folder
from innclime.sources.outputs import load_table, save_table
from innclime.sources.quarantine import quarantine_invalid
from innclime.sources.tables import read_table


def hotel_master_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert a batch of hotel messages into the hotel table, and report the merge action per id.

    The first run initialises the table with the latest record for each id in the hotel feed.
    """
    folder = output_folder(spark, out_dir)
    target = load_table(folder / "hotels")
    if target is None:
        feed = read_table(spark, data_dir, "hotel_feed")
        target = latest_by_key(feed, ["hotel_id"], HOTEL_ATTRIBUTES)
    messages = read_table(spark, data_dir, "hotel_messages")
    valid_records = quarantine_invalid(
        decode_hotels(messages), folder / "decoded_hotels"
    )
    source = latest_by_key(valid_records, ["hotel_id"], HOTEL_ATTRIBUTES)

    action = F.when(F.col("old") == F.col("new"), "same").otherwise(F.col("action"))
    geohash_changed = (F.col("action") == "update") & ~F.col("old.geohash").eqNullSafe(
        F.col("new.geohash")
    )
    aligned = align_by_key(target, source, ["hotel_id"])
    report = save_table(
        aligned.select(
            "merged.*", action.alias("action"), geohash_changed.alias("moved")
        ),
        folder / "hotel_changes",
    )
    save_table(report.select(*HOTEL_COLUMNS), folder / "hotels")
    return report


def hotel_history(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save each hotel's version history, which tracks name and location changes."""
    history = versions(read_table(spark, data_dir, "hotel_feed"))
    return save_table(history, output_folder(spark, out_dir) / "hotel_history")


def hotel_first_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first record per hotel id, with counts of its records, variants and geohashes."""
    records = read_table(spark, data_dir, "hotel_feed")
    first_records = first_by_key(
        records,
        ["hotel_id"],
        HOTEL_ATTRIBUTES,
        F.min("msg_id").alias("first_msg_id"),
        F.count("*").alias("n_records"),
    )
    variant_counts = (
        records.select(*HOTEL_COLUMNS)
        .distinct()
        .groupBy("hotel_id")
        .agg(
            F.count("*").alias("n_variants"),
            F.count_distinct("geohash").alias("n_geohashes"),
        )
    )
    return first_records.join(variant_counts, "hotel_id")


def hotel_geohash_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Validate each record's geohash against its coordinates, and save a repaired copy of the feed.

    A hotel with an incorrect geohash silently joins to no readings, or to another location's.
    """
    records = read_table(spark, data_dir, "hotel_feed")
    save_table(
        repair_geohash(records), output_folder(spark, out_dir) / "repaired_hotels"
    )

    computed = F.col("computed_geohash")
    normalised = normalise_text("geohash")
    status = (
        F.when(computed.isNull(), "no_coordinates")
        .when(F.col("geohash") == computed, "ok")
        .when(normalised.isNull(), "missing")
        .when(
            normalised.startswith(computed) | computed.startswith(normalised),
            "badly_written",
        )
        .otherwise("wrong_cell")
    )
    return with_computed_geohash(records).select(
        "msg_id",
        "hotel_id",
        "geohash",
        "computed_geohash",
        status.alias("status"),
        F.coalesce(computed, "geohash").alias("repaired_geohash"),
    )


def hotel_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate hotels into connected components, matching on coordinates or name and cell.

    Ids that share a match key are linked to the smallest of those ids rather than pairwise, so the
    edge count grows linearly with the record count instead of quadratically.
    """
    records = read_table(spark, data_dir, "hotel_feed")
    at_origin = (F.abs("latitude") + F.abs("longitude")) == 0
    located_records = records.filter(
        is_valid_coordinate("latitude", "longitude") & ~at_origin
    )
    name_keys = records.select(
        "hotel_id",
        normalise_text("hotel_name").alias("name"),
        normalise_text("geohash").alias("cell"),
    )
    match_columns = ["latitude", "longitude", "name", "cell"]
    hotel_keys = (
        located_records.select("hotel_id", "latitude", "longitude")
        .unionByName(name_keys.dropna(), allowMissingColumns=True)
        .distinct()
    )
    key_stats = hotel_keys.groupBy(*match_columns).agg(
        F.min("hotel_id").alias("hub"), F.count("*").alias("size")
    )
    shared_keys = key_stats.filter(F.col("size") > 1)
    edges = lookup_join(
        hotel_keys, shared_keys, match_columns, ["hotel_id"], size="size"
    ).select("hotel_id", "hub")

    hotels = with_component(records.select("hotel_id").distinct(), "hotel_id", edges)
    group_sizes = hotels.groupBy("component").agg(F.count("*").alias("group_size"))
    joined = lookup_join(
        hotels, group_sizes, ["component"], ["hotel_id"], size="group_size"
    )
    return joined.selectExpr("hotel_id", "component as group_id", "group_size")


def hotel_cell_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group adjacent cells containing hotels into connected regions that need weather data."""
    hotels = deduplicate_hotels(read_table(spark, data_dir, "hotel_feed"))
    located_hotels = hotels.filter(F.col("cell_id") != NO_CELL)
    cells = materialize(
        located_hotels.groupBy("cell_id").agg(F.count("*").alias("n_hotels"))
    )
    candidate_edges = replicate_to_neighbours(
        cells.select("cell_id", F.col("cell_id").alias("from_id"))
    )
    edges = filter_to_place_cells(candidate_edges, cells).select("from_id", "cell_id")

    cell_components = with_component(cells, "cell_id", edges).withColumn(
        "cell", cell_to_geohash("cell_id")
    )
    regions = cell_components.groupBy("component").agg(
        F.min("cell").alias("region"),
        F.count("*").alias("region_cells"),
        F.sum("n_hotels").alias("region_hotels"),
    )
    joined = lookup_join(
        cell_components, regions, ["component"], ["cell_id"], size="region_cells"
    )
    return joined.select("cell", "region", "n_hotels", "region_cells", "region_hotels")
