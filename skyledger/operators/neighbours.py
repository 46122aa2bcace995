"""Estimate missing days from the nearest place that has them.

Places lie in cubes in space, which have neither poles nor a date line. A missing day looks for donors in its own cube
and those around it; if the nearest is not surely within one edge length, cubes four times as wide follow. So each day
meets the few places near it, never all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.operators.analytics import missing_day_gaps
from skyledger.session import ensure_rdd_checkpoint_dir
from skyledger.sources.tables import MEASURES

RADIUS_KM = 6371.0
#: Edge lengths of the cubes; the last one exceeds the globe's diameter.
EDGES_KM = [12.5, 50.0, 200.0, 800.0, 3200.0, 12800.0]


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """The great-circle distance of two places in kilometres."""
    lat1, lon1, lat2, lon2 = (F.radians(c) for c in (lat1, lon1, lat2, lon2))
    half = F.pow(F.sin((lat2 - lat1) / 2), 2) + F.cos(lat1) * F.cos(lat2) * F.pow(F.sin((lon2 - lon1) / 2), 2)
    return 2 * RADIUS_KM * F.asin(F.sqrt(F.least(half, F.lit(1.0))))


def _cube(edge: float) -> list[Column]:
    """The cube of a place, as three whole numbers."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return [F.floor(RADIUS_KM * c / edge) for c in (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))]


def neighbour_filled_days(daily: DataFrame, countries: DataFrame) -> DataFrame:
    """Every day missing inside a country's stored series, with the measures of the nearest country that has them all.

    Distances are rounded to metres; of equally near countries the first by name gives its day. Without any donor on a
    date the donor, its distance and measures are NULL.
    """
    ensure_rdd_checkpoint_dir(daily.sparkSession)
    places = countries.select("country_name", "latitude", "longitude")
    gaps = missing_day_gaps(daily).select("country_name", F.explode(F.sequence("gap_start", "gap_end")).alias("date"))
    waiting = gaps.join(places, "country_name").checkpoint()
    complete = daily.dropna(subset=MEASURES).join(places, "country_name")
    # Places at the same point are equally near to every other one, so the first by name stands for all.
    donors = complete.groupBy("date", "latitude", "longitude").agg(
        F.min(F.struct("country_name", *MEASURES)).alias("donor")).checkpoint()
    filled = []
    near = F.array(*(F.lit(k) for k in (-1, 0, 1)))
    for edge in EDGES_KM:
        x, y, z = _cube(edge)
        there = donors.select("date", x.alias("x"), y.alias("y"), z.alias("z"), F.col("latitude").alias("donor_lat"),
                              F.col("longitude").alias("donor_lon"), "donor")
        around = waiting.select("*", F.explode(near).alias("dx")).select("*", F.explode(near).alias("dy")).select(
            "*", F.explode(near).alias("dz")).select(
            "country_name", "date", "latitude", "longitude", (x + F.col("dx")).alias("x"), (y + F.col("dy")).alias("y"),
            (z + F.col("dz")).alias("z"))
        far = F.round(distance_km(F.col("latitude"), F.col("longitude"), F.col("donor_lat"), F.col("donor_lon")), 3)
        sure = edge - 0.001 if edge < EDGES_KM[-1] else float("inf")  # the widest cubes leave no place out
        nearest = around.join(there, ["date", "x", "y", "z"]).groupBy("country_name", "date").agg(
            F.min(F.struct(far.alias("km"), "donor")).alias("best")).where(F.col("best.km") < sure)
        found = waiting.join(nearest, ["country_name", "date"], "left").checkpoint()
        filled.append(found.where("best is not null"))
        waiting = found.where("best is null").drop("best")
    result = waiting.withColumn("best", F.lit(None).cast(filled[0].schema["best"].dataType))
    for found in filled:
        result = result.unionByName(found)
    return result.select("country_name", "date", F.col("best.donor.country_name").alias("donor_name"),
                         F.col("best.km").alias("distance_km"), *(F.col(f"best.donor.{m}").alias(m) for m in MEASURES))
