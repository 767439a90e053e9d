"""Roll daily nominations up through the location-to-plant mapping.

Scale notes.  ``nominations`` is the only large table and one location role can
hold a tenth of its rows or more.  Every monthly rollup therefore aggregates the
nominations by (month, location_role_id) *before* joining the mapping: the
partial aggregate runs map-side, so a hot role reaches the shuffle as one row
per task and month instead of millions, and the join afterwards sees a table
the size of roles x months.  Multiplying by the role sign and fanning out over
repeated bridge rows distributes over the sum, so the result equals joining
row by row first.  Only the row-level star join keeps one output row per
nomination; there the hot roles are salted (`operators.skew`) unless the mapping
side is small enough to broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from burnlink import config
from burnlink.functions import columns as C


def in_window(nominations: DataFrame, start=config.WINDOW_START, end=config.WINDOW_END) -> DataFrame:
    """Nominations whose gas day lies in the closed range [start, end] (pushed to the scan)."""
    return nominations.where(F.col("gas_day").between(F.lit(str(start)).cast("date"), F.lit(str(end)).cast("date")))


def _as_date(d):
    return dt.date.fromisoformat(d) if isinstance(d, str) else d


def role_signs(location_roles: DataFrame, roles: DataFrame) -> DataFrame:
    """location_role_id -> location_id, role_id, sign.  ``roles`` is a fixed six-row table, so it is broadcast."""
    return location_roles.select("location_role_id", "location_id", "role_id").join(
        F.broadcast(roles.select("role_id", "sign")), "role_id"
    )


def location_plant_map(location_plants: DataFrame, plants: DataFrame) -> DataFrame:
    """Bridge rows resolved to (location_id, plant_code); repeated rows and shared codes kept."""
    return location_plants.select("location_id", "plant_id").join(
        plants.select("plant_id", "plant_code"), "plant_id"
    ).select("location_id", "plant_code")


def mapping_lookup(location_roles, roles, location_plants, plants) -> DataFrame:
    """One row per (location role, bridge row): location_role_id, location_id, role_id, sign, plant_id, plant_code."""
    bridge = location_plants.select("location_id", "plant_id").join(
        plants.select("plant_id", "plant_code"), "plant_id"
    )
    return role_signs(location_roles, roles).join(bridge, "location_id")


def monthly_role_volume(
    nominations: DataFrame,
    start=config.WINDOW_START,
    end=config.WINDOW_END,
    include_no_notice: bool = True,
) -> DataFrame:
    """Per (month, location_role_id) in the window: the sum of row volumes (NULL if all NULL).

    The volume of a row is scheduled + no_notice (NULL if either is NULL), or
    scheduled alone when `include_no_notice` is False.
    """
    vol = C.total_volume() if include_no_notice else F.col("scheduled")
    return (
        in_window(nominations, start, end)
        .groupBy(C.month_bucket("gas_day").alias("month"), "location_role_id")
        .agg(F.sum(vol).alias("volume"))
    )


def monthly_feed(nominations: DataFrame, start=config.WINDOW_START, end=config.WINDOW_END) -> DataFrame:
    """The window's nominations with one row per month and role, in the layout of the feed.

    A monthly rollup of it equals that of the feed itself. A job with several rollups writes it once and reads
    that small table for each, instead of the feed.
    """
    return monthly_role_volume(nominations, start, end).select(
        F.greatest("month", F.lit(_as_date(start))).alias("gas_day"), "location_role_id", F.col("volume").alias("scheduled"), F.lit(0).cast("long").alias("no_notice")
    )


def monthly_role_counts(
    nominations: DataFrame, start=config.WINDOW_START, end=config.WINDOW_END
) -> DataFrame:
    """Per (month, location_role_id) in the window: summed volume (as `monthly_role_volume`) and row count."""
    return (
        in_window(nominations, start, end)
        .groupBy(C.month_bucket("gas_day").alias("month"), "location_role_id")
        .agg(F.sum(C.total_volume()).alias("volume"), F.count(F.lit(1)).alias("n_rows"))
    )


def build_master(
    nominations,
    location_roles,
    roles,
    location_plants,
    plants,
    start=config.WINDOW_START,
    end=config.WINDOW_END,
) -> DataFrame:
    """Monthly signed volume per (month, location_id, plant_code): the master every scoring job reads.

    Inner joins drop unmapped rows; a repeated bridge row counts its location
    twice and a location on two plants counts in full for both.  ``nominated``
    is the sum of -(scheduled + no_notice) * sign over the joined rows, NULL when
    every term is NULL.  Output is hash-partitioned by plant_code, which every
    per-plant step downstream can reuse without another shuffle.
    """
    lookup = mapping_lookup(location_roles, roles, location_plants, plants)
    return master_of_roles(monthly_role_volume(nominations, start, end), lookup)


def master_of_roles(role_volume: DataFrame, lookup: DataFrame) -> DataFrame:
    """The master from volumes per (month, location_role_id) and a `mapping_lookup`."""
    return (
        role_volume.join(lookup, "location_role_id")
        .repartition("plant_code")
        .groupBy("month", "location_id", "plant_code")
        .agg(F.sum(C.signed("volume")).alias("nominated"))
    )


def refreshed_cells(
    nominations, location_roles, roles, location_plants, plants, since: dt.datetime, start=config.WINDOW_START, end=config.WINDOW_END
) -> DataFrame:
    """Master cells that nominations posted from `since` (UTC) on touch, with the value before and after them.

    One pass over the feed sums both; old_nominated is NULL if the cell didn't exist, and n_new counts the joined new rows.
    """
    new = F.col("posted_at") >= posted_from(since)
    volumes = (
        in_window(nominations, start, end)
        .groupBy(C.month_bucket("gas_day").alias("month"), "location_role_id")
        .agg(F.sum(F.when(~new, C.total_volume())).alias("old"), F.sum(C.total_volume()).alias("all"), F.count_if(new).alias("n_new"))
    )
    joined = volumes.join(mapping_lookup(location_roles, roles, location_plants, plants), "location_role_id")
    sums = [F.sum(C.signed("old")).alias("old_nominated"), F.sum(C.signed("all")).alias("nominated"), F.sum("n_new").alias("n_new")]
    return joined.groupBy("month", "location_id", "plant_code").agg(*sums).where("n_new > 0")


def posted_from(since: dt.datetime):
    """A UTC time as a timestamp constant, whatever the session's time zone."""
    return F.timestamp_seconds(F.lit(int(since.replace(tzinfo=dt.timezone.utc).timestamp())))


def nomination_star_join(
    nominations, location_roles, roles, location_plants, plants, start=config.WINDOW_START, end=config.WINDOW_END
) -> DataFrame:
    """Row-level nominations in the window, enriched with location, role sign and plant, both signed measures."""
    from burnlink.operators.skew import join_dimension

    lookup = mapping_lookup(location_roles, roles, location_plants, plants)
    rows = in_window(nominations, start, end).select("gas_day", "location_role_id", "scheduled", "no_notice")
    return (
        join_dimension(rows, lookup, "location_role_id")
        .select(
            "gas_day",
            C.month_bucket("gas_day").alias("month"),
            "location_role_id",
            "location_id",
            "role_id",
            "sign",
            "plant_id",
            "plant_code",
            "scheduled",
            "no_notice",
            C.signed("scheduled").alias("signed_scheduled"),
            C.signed(C.total_volume()).alias("signed_total"),
        )
    )


def plant_monthly_scheduled(
    nominations, location_roles, roles, location_plants, plants, start=config.WINDOW_START, end=config.WINDOW_END
) -> DataFrame:
    """Monthly signed scheduled volume per plant over all its mapped locations (no-notice ignored)."""
    lookup = mapping_lookup(location_roles, roles, location_plants, plants)
    return (
        monthly_role_volume(nominations, start, end, include_no_notice=False)
        .join(lookup, "location_role_id")
        .groupBy("plant_code", "month")
        .agg(F.sum(C.signed("volume")).alias("scheduled_net"))
    )


def plant_slice(master: DataFrame, plant_code: int) -> DataFrame:
    """The (month, nominated) rows of one plant, one per location and month; a filter that Parquet can push down."""
    return master.where(F.col("plant_code") == plant_code).select("month", "nominated")


def plant_monthly_nominated(master: DataFrame) -> DataFrame:
    """One nominated total per (plant_code, month) over the plant's locations, with their count."""
    return master.groupBy("plant_code", "month").agg(
        F.sum("nominated").alias("nominated"), F.count(F.lit(1)).cast("int").alias("n_locations")
    )


def location_sets(master: DataFrame) -> DataFrame:
    """Each plant's distinct master locations, ascending as numbers and ';'-joined, with their count."""
    return master.groupBy("plant_code").agg(
        C.join_ids(F.collect_set("location_id")).alias("location_ids"),
        F.count_distinct("location_id").cast("int").alias("n_locations"),
    )


def master_counts(master: DataFrame, mapping: DataFrame) -> DataFrame:
    """Workload size: distinct plants and locations in the master, master rows, mapping rows.

    Both inputs are tagged and unioned so that one aggregation computes all four counts.
    """
    tagged = master.select("plant_code", "location_id", F.lit(True).alias("_m")).unionByName(
        mapping.select(
            F.lit(None).cast("bigint").alias("plant_code"),
            F.lit(None).cast("bigint").alias("location_id"),
            F.lit(False).alias("_m"),
        )
    )
    return tagged.agg(
        F.count_distinct(F.when(F.col("_m"), F.col("plant_code"))).alias("n_plants"),
        F.count_distinct(F.when(F.col("_m"), F.col("location_id"))).alias("n_locations"),
        F.count_if(F.col("_m")).alias("n_master_rows"),
        F.count_if(~F.col("_m")).alias("n_mapping_rows"),
    )


def ordered_master(master: DataFrame) -> DataFrame:
    """Master rows with seq, their 1-based position within the plant ordered by location then month."""
    from pyspark.sql import Window

    w = Window.partitionBy("plant_code").orderBy("location_id", "month")
    return master.select(
        "plant_code",
        F.row_number().over(w).cast("int").alias("seq"),
        "location_id",
        "month",
        "nominated",
    )


def location_contribution_share(master: DataFrame) -> DataFrame:
    """Each master row with its plant's monthly total and its share of that total."""
    totals = plant_monthly_nominated(master).select(
        "plant_code", "month", F.col("nominated").alias("plant_nominated")
    )
    return master.join(totals, ["plant_code", "month"]).select(
        "month",
        "location_id",
        "plant_code",
        "nominated",
        "plant_nominated",
        F.when(F.col("plant_nominated") != 0, F.col("nominated") / F.col("plant_nominated")).alias("share"),
    )


def shared_locations(mapping: DataFrame) -> DataFrame:
    """Locations mapped to two or more distinct plant codes, with the codes and their bridge row count."""
    return (
        mapping.groupBy("location_id")
        .agg(
            F.array_sort(F.collect_set("plant_code")).alias("plant_codes"),
            F.count(F.lit(1)).alias("n_bridge_rows"),
        )
        .where(F.size("plant_codes") >= 2)
    )


def plant_code_conflicts(plants: DataFrame, location_plants: DataFrame) -> DataFrame:
    """Plant codes shared by two or more plant ids, whose volumes merge into one plant in every rollup.

    One row per shared code: the sorted plant ids, and the distinct locations and bridge rows behind them.
    """
    shared = (
        plants.groupBy("plant_code")
        .agg(F.array_sort(F.collect_set("plant_id")).alias("plant_ids"))
        .where(F.size("plant_ids") >= 2)
    )
    ids = shared.select("plant_code", F.explode("plant_ids").alias("plant_id"))
    bridge = location_plants.select("plant_id", "location_id").join(ids, "plant_id").groupBy("plant_code").agg(
        F.count_distinct("location_id").alias("n_locations"), F.count(F.lit(1)).alias("n_bridge_rows")
    )
    return shared.join(bridge, "plant_code", "left").select(
        "plant_code",
        "plant_ids",
        F.coalesce("n_locations", F.lit(0)).alias("n_locations"),
        F.coalesce("n_bridge_rows", F.lit(0)).alias("n_bridge_rows"),
    )


def plant_month_contributions(master: DataFrame, mapping: DataFrame) -> DataFrame:
    """Per plant and month: its nominated volume, the part from locations that other plants also map, and that part's share."""
    shared = shared_locations(mapping).select("location_id", F.lit(True).alias("_shared"))
    totals = master.join(shared, "location_id", "left").groupBy("plant_code", "month").agg(
        F.sum("nominated").alias("nominated"),
        F.coalesce(F.sum(F.when(F.col("_shared"), F.col("nominated"))), F.lit(0)).alias("shared_nominated"),
    )
    return totals.withColumn("share", F.when(F.col("nominated") != 0, F.col("shared_nominated") / F.col("nominated")))
