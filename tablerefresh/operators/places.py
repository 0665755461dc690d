"""Questions about places on Earth that lie near one another."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0088


def distance_km(lat: Column, long: Column, other_lat: Column, other_long: Column) -> Column:
    """Distance along the surface of a sphere; the same in both directions, to the last bit."""
    up, along = (F.pow(F.sin(F.radians(a - b) / 2), F.lit(2)) for a, b in ((lat, other_lat), (long, other_long)))
    chord = up + along * (F.cos(F.radians(lat)) * F.cos(F.radians(other_lat)))
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))


def _bands(km: float) -> tuple[float, float]:
    """Degrees of latitude that ``km`` take, a little more as positions are rounded, and the height of bands no lower."""
    reach = math.degrees(km / EARTH_RADIUS_KM) * (1 + 1e-6)
    return reach, 180 / max(1, math.floor(180 / reach))


def _columns(band: Column, height: float) -> Column:
    """How many cells a band of latitude is cut into, so that none is narrower than the band is high."""
    edge = F.greatest(F.abs(band * height - 90), F.abs((band + 1) * height - 90))
    return F.greatest(F.floor(360 * F.cos(F.radians(edge)) / height), F.lit(1))


def _cells_of(places: DataFrame, km: float) -> DataFrame:
    """``places`` with the cell that each lies in."""
    _, height = _bands(km)
    count = _columns(F.col("band"), height)
    return (places.withColumn("band", F.least(F.floor((F.col("lat") + 90) / height), F.lit(round(180 / height) - 1)))
            .withColumn("cell", F.pmod(F.floor((F.col("long") + 180) / 360 * count), count)))


def _cells_near(places: DataFrame, km: float) -> DataFrame:
    """``places`` once for each cell that may hold a place within ``km``: about nine, save at the poles."""
    reach, height = _bands(km)
    lat, long = F.col("lat"), F.col("long")
    # Around a pole, places of any longitude are near.
    aside = F.when(F.abs(lat) + reach < 90, F.degrees(F.asin(F.sin(F.radians(F.lit(reach))) / F.cos(F.radians(lat))))).otherwise(180)
    lowest = F.greatest(F.floor((lat - reach + 90) / height), F.lit(0))
    highest = F.least(F.floor((lat + reach + 90) / height), F.lit(round(180 / height) - 1))
    west, east = (F.floor((long + side + 180) / 360 * F.col("count")) for side in (-F.col("aside"), F.col("aside")))
    cells = F.array_distinct(F.transform(F.sequence(west, east), lambda cell: F.pmod(cell, F.col("count"))))
    return (places.withColumn("aside", aside).withColumn("band", F.explode(F.sequence(lowest, highest)))
            .withColumn("count", _columns(F.col("band"), height)).withColumn("cell", F.explode(cells)).drop("aside", "count"))


def others_within(places: DataFrame, id_column: str, lat: str, long: str, km: float) -> DataFrame:
    """Each distinct id and place, with ``nearby``: other ids that have a place within ``km``.

    Rows with a NULL or a place that isn't on Earth are left out.  The Earth is
    cut into bands of latitude and these into cells, ``km`` high and wide, so
    only places of neighbouring cells are compared, also at the poles and across
    the 180th meridian.  An id with a single place is only counted, however many
    share that place.
    """
    own = [F.col(id_column).alias("id"), F.col(lat).alias("lat"), F.col(long).alias("long")]
    rows = places.select(*own).filter("id IS NOT NULL AND abs(lat) <= 90 AND abs(long) <= 180").distinct()
    several = rows.groupBy("id").count().filter("count > 1").select("id")
    # Ids with several places, which are few, are listed: each counts once for a place near two of its own.
    single = rows.join(several, "id", "left_anti").groupBy("lat", "long").agg(F.count("*").alias("single"))
    others = single.withColumn("roaming", F.lit(None)).unionByName(
        rows.join(several, "id", "left_semi").select("lat", "long", F.lit(0).alias("single"), F.col("id").alias("roaming")))

    # Others go to every cell near them, so what a place counts is in its own cell and is summed up before it is sent on.
    asking = _cells_of(rows.select("lat", "long").distinct(), km)
    others = _cells_near(others, km).withColumnsRenamed({"lat": "other_lat", "long": "other_long"})
    # Sizes can't be foretold after rows are multiplied, so neither side may be sent whole to every task.
    pairs = others.hint("merge").join(asking, ["band", "cell"]).filter(
        (F.abs(F.col("lat") - F.col("other_lat")) <= _bands(km)[0])
        & (distance_km(F.col("lat"), F.col("long"), F.col("other_lat"), F.col("other_long")) <= km))
    found = pairs.groupBy("lat", "long").agg(F.sum("single").alias("single"), F.count_distinct("roaming").alias("roaming"))
    # Every id is near its own place and isn't another one.
    return rows.join(found, ["lat", "long"]).select(
        F.col("id").alias(id_column), F.col("lat").alias(lat), F.col("long").alias(long),
        (F.col("single") + F.col("roaming") - 1).alias("nearby"))
