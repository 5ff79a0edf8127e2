"""Close pairs and nearest neighbours of points on a sphere, found through 3-D grids."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.functions.geo import EARTH_RADIUS_M, haversine_metres


def _xyz(lat: str, lon: str):
    p, lam = F.radians(F.col(lat)), F.radians(F.col(lon))
    return (F.lit(EARTH_RADIUS_M) * F.cos(p) * F.cos(lam),
            F.lit(EARTH_RADIUS_M) * F.cos(p) * F.sin(lam),
            F.lit(EARTH_RADIUS_M) * F.sin(p))


_AROUND = [(i, j, k) for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)]
FIRST_CELL_M = 2_000.0
CELL_GROWTH = 4


def nearest_of_other_kind(points: DataFrame) -> DataFrame:
    """For each point (id, kind, lat, lon) the nearest one of another kind: ``id``, ``nearest`` and ``metres``.

    NULL is a kind of its own. Points are looked up in the cells of a 3-D grid
    around their own. Whatever lies outside these is farther away than a
    cell's side, so a neighbour within that distance is certainly the nearest.
    Points without one go on to cells four times as wide, at last to cells that
    hold the whole sphere. Of several at the least distance the least id is
    named. There is no row only if all points are of one kind.

    Each cell keeps the points of its commonest kind apart, and points of that
    kind are compared with the others only. So a region that belongs to one
    kind costs no comparisons within it.
    """
    x, y, z = _xyz("lat", "lon")
    kind = F.when(F.col("kind").isNull(), F.lit("")).otherwise(F.concat(F.lit("="), "kind"))
    points = points.select("id", kind.alias("kind"), "lat", "lon", x.alias("x"), y.alias("y"), z.alias("z")).checkpoint()
    pending, found, side = points, points.sparkSession.createDataFrame([], f"id {points.schema['id'].dataType.simpleString()}, "
                                                                       f"nearest {points.schema['id'].dataType.simpleString()}, metres double"), FIRST_CELL_M
    while True:
        whole = side >= 2 * EARTH_RADIUS_M
        cell = [F.floor(F.col(c) / side) for c in ("x", "y", "z")]
        common = (points.groupBy(F.array(*cell).alias("cell"), "kind").count()
                  .groupBy("cell").agg(F.max_by("kind", F.struct("count", "kind")).alias("common")))
        home = points.withColumn("cell", F.array(*cell)).join(common, "cell").select(
            "cell", (F.col("kind") == F.col("common")).alias("is_common"), F.col("id").alias("nearest"), F.col("kind").alias("other"),
            F.col("lat").alias("lat2"), F.col("lon").alias("lon2"))
        around = F.array(*(F.array(*(c + i for c, i in zip(cell, step, strict=True))) for step in _AROUND))
        probes = pending.select("id", "kind", "lat", "lon", F.explode(around).alias("cell")).join(common, "cell").select(
            "id", "kind", "lat", "lon", "cell", F.explode(F.when(
                F.col("kind") == F.col("common"), F.array(F.lit(False))).otherwise(F.array(F.lit(False), F.lit(True)))).alias("is_common"))
        metres = haversine_metres(F.col("lat"), F.col("lon"), F.col("lat2"), F.col("lon2"))
        best = (probes.join(home, ["cell", "is_common"]).where("kind != other")
                .groupBy("id").agg(F.min(F.struct(metres.alias("metres"), "nearest")).alias("best"))
                .select("id", "best.nearest", "best.metres").where(F.lit(whole) | (F.col("metres") <= side)).checkpoint())
        found = found.unionByName(best)
        pending = pending.join(best.select("id"), "id", "left_anti").checkpoint()
        if whole or pending.isEmpty():
            return found
        side *= CELL_GROWTH


def proximity_links(points: DataFrame, max_metres: float) -> DataFrame:
    """Edges (src, dst) that connect every pair of points (id, lat, lon) within
    ``max_metres`` of great-circle distance into one component, without
    comparing all pairs of a neighbourhood.

    Points are embedded in 3-D; two points within the distance have a chord of
    at most ``s``. Points sharing a fine cell of side ``s / sqrt(3)`` are all
    within reach of each other, so each is linked to its cell's least point
    (a star, linear in the points). Pairs in different fine cells are found by
    an equi-join on coarse cells of side ``s`` against the 27 neighbouring
    coarse cells, and kept when their exact haversine distance is within reach.
    """
    chord = 2 * EARTH_RADIUS_M * math.sin(max_metres / (2 * EARTH_RADIUS_M))
    fine = chord / math.sqrt(3) * (1 - 1e-9)
    x, y, z = _xyz("lat", "lon")
    pts = points.select("id", "lat", "lon", x.alias("x"), y.alias("y"), z.alias("z"))
    pts = pts.withColumns({
        "fine": F.array(*[F.floor(F.col(c) / fine) for c in ("x", "y", "z")]),
        "cx": F.floor(F.col("x") / chord), "cy": F.floor(F.col("y") / chord),
        "cz": F.floor(F.col("z") / chord),
    })
    reps = pts.groupBy("fine").agg(F.min("id").alias("rep"))
    stars = (pts.join(reps, "fine").where(F.col("id") != F.col("rep"))
             .select(F.col("id").alias("src"), F.col("rep").alias("dst")))
    offsets = F.array(*[F.array(F.lit(i), F.lit(j), F.lit(k))
                        for i in (-1, 0, 1) for j in (-1, 0, 1) for k in (-1, 0, 1)])
    probe = pts.select(F.col("id").alias("a"), F.col("lat").alias("alat"), F.col("lon").alias("alon"),
                       F.col("fine").alias("afine"),
                       F.explode(offsets).alias("o"), "cx", "cy", "cz")
    probe = probe.select("a", "alat", "alon", "afine",
                         (F.col("cx") + F.col("o")[0]).alias("cx"),
                         (F.col("cy") + F.col("o")[1]).alias("cy"),
                         (F.col("cz") + F.col("o")[2]).alias("cz"))
    home = pts.select(F.col("id").alias("b"), F.col("lat").alias("blat"), F.col("lon").alias("blon"),
                      F.col("fine").alias("bfine"), "cx", "cy", "cz")
    pairs = probe.join(home, ["cx", "cy", "cz"]).where(
        (F.col("a") < F.col("b")) & (F.col("afine") != F.col("bfine")))
    near = pairs.where(haversine_metres(F.col("alat"), F.col("alon"), F.col("blat"), F.col("blon"))
                       <= max_metres)
    return stars.unionByName(near.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def pairs_within(points: DataFrame, max_metres: float, same: list[str]) -> DataFrame:
    """(a, b): every two rows of ``points`` (lat, lon, ...) that agree in the columns ``same`` and lie at most ``max_metres`` apart.

    Pairs come both ways, and each row with itself. Their number grows with
    the square of the density, so aggregate them by ``a`` at once: then they
    are added up as they are found and never stored.

    Rows are looked up in a 3-D grid whose cells are twice as wide as the
    straight line through the sphere between two points that far apart, so
    that each row reaches two cells in every direction at most. The line's length
    settles all pairs but those within a hair of the limit.
    """
    chord = 2 * EARTH_RADIUS_M * math.sin(min(max_metres / (2 * EARTH_RADIUS_M), math.pi / 2))
    surely, hardly = max(chord * (1 - 1e-9) - 1e-3, 0.0), chord * (1 + 1e-9) + 1e-3
    axes = ["x", "y", "z"]
    placed = points.select(*same, F.struct("*", *(c.alias(n) for c, n in zip(_xyz("lat", "lon"), axes, strict=True))).alias("b"))
    reached = placed.withColumnRenamed("b", "a")
    for n in axes:
        placed = placed.withColumn(n, F.floor(F.col(f"b.{n}") / (2 * hardly)))
        low, high = (F.floor((F.col(f"a.{n}") + d) / (2 * hardly)) for d in (-hardly, hardly))
        reached = reached.withColumn(n, F.explode(F.sequence(low, high)))
    line = sum(((F.col(f"a.{n}") - F.col(f"b.{n}")) * (F.col(f"a.{n}") - F.col(f"b.{n}")) for n in axes), F.lit(0.0))
    metres = haversine_metres(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    return (reached.join(placed, [*same, *axes]).where(line <= hardly ** 2)
            .where((line < surely ** 2) | (metres <= max_metres)).select("a", "b"))
