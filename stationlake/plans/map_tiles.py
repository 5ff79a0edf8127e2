"""Map points stored by place, so that a map window reads only the files near it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationlake.plans.gold import MART_SQL, with_silver

TILES = {"latitude_mapa": ("lat_tile", 90), "longitude_mapa": ("lon_tile", 180)}  # tiles are a degree wide, up to these limits
DEFAULT_LATITUDES = (-10.6, -8.7)  # the surroundings of the state AL
DEFAULT_LONGITUDES = (-38.3, -35.1)


def _tile(degrees: Column, limit: int) -> Column:
    """The tile of a coordinate. Those off the globe share the outermost tiles."""
    return F.floor(F.greatest(F.lit(float(-limit)), F.least(F.lit(float(limit)), degrees))).cast("int")


def write_map_tiles(points: DataFrame, path: str) -> None:
    """Store map points in one folder per square degree; crowded ones get several files. Points that lack a coordinate are never in a window and left out."""
    placed = points.where(" AND ".join(f"{c} IS NOT NULL" for c in TILES)).withColumns(
        {tile: _tile(F.col(c), limit) for c, (tile, limit) in TILES.items()})
    folders = [tile for tile, _ in TILES.values()]
    placed.hint("rebalance", *map(F.col, folders)).write.partitionBy(*folders).parquet(path)


def map_window(spark: SparkSession, path: str, schema: StructType, latitudes: tuple[float, float] = DEFAULT_LATITUDES,
               longitudes: tuple[float, float] = DEFAULT_LONGITUDES) -> DataFrame:
    """The stored points with both coordinates inside the ranges, bounds included. Only the folders of the window's tiles are read."""
    stored = StructType([*schema.fields]).add("lat_tile", "integer").add("lon_tile", "integer")
    points = spark.read.schema(stored).parquet(path)
    for (column, (tile, limit)), (low, high) in zip(TILES.items(), (latitudes, longitudes), strict=True):
        first, last = (int(max(-limit, min(limit, x)) // 1) for x in (low, high))
        points = points.where(F.col(tile).between(first, last) & F.col(column).between(low, high))
    return points.select(schema.names)


# Reference SQL (DuckDB dialect) of the default window.
MAP_WINDOW_SQL = with_silver(f"""
SELECT * FROM ({MART_SQL["station_map"]})
WHERE latitude_mapa BETWEEN {DEFAULT_LATITUDES[0]} AND {DEFAULT_LATITUDES[1]}
  AND longitude_mapa BETWEEN {DEFAULT_LONGITUDES[0]} AND {DEFAULT_LONGITUDES[1]}""")
