"""Station identities and co-located registrations, as connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.graph import connected_components
from stationlake.operators.spatial import proximity_links


def identity_nodes(records: DataFrame) -> DataFrame:
    """Per record its tax-id node ('cnpj:' + digits) and registry-code node ('simp:' + code)."""
    digits = F.regexp_replace("cnpj", "[^0-9]", "")
    return records.select(
        F.when(F.col("cnpj").isNotNull() & (digits != ""), F.concat(F.lit("cnpj:"), digits)).alias("a"),
        F.when(F.col("codigoSIMP").isNotNull(), F.concat(F.lit("simp:"), F.col("codigoSIMP"))).alias("b"))


def _sizes(labels: DataFrame) -> DataFrame:
    """Join each labelled node to its component size. The size table has one
    row per component; a very large component is a skewed key, which
    adaptive execution splits across tasks."""
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label")


def station_identity_groups(records: DataFrame) -> DataFrame:
    """Tax ids and registry codes that occur together, grouped transitively."""
    pairs = identity_nodes(records).distinct()
    nodes = (pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node")))
             .where(F.col("node").isNotNull()))
    edges = pairs.where(F.col("a").isNotNull() & F.col("b").isNotNull()).select(
        F.col("a").alias("src"), F.col("b").alias("dst"))
    labels = connected_components(nodes, edges)
    return _sizes(labels).select("node", F.col("label").alias("group_id"),
                                 F.col("size").alias("group_size"))


def colocated_station_clusters(profiles: DataFrame, max_metres: float = 30.0) -> DataFrame:
    """Stations whose profile positions lie within ``max_metres`` of each
    other, transitively; one row per station in a cluster of two or more.

    Stations at an identical position are tied to one point node first, so a
    copied default geocode shared by many stations costs one edge each."""
    located = profiles.where(F.col("cnpj").isNotNull() & F.col("latitude_mapa").isNotNull()
                             & F.col("longitude_mapa").isNotNull())
    pos = located.select("cnpj", F.col("latitude_mapa").alias("lat"), F.col("longitude_mapa").alias("lon"),
                         F.concat(F.lit("p:"), F.col("latitude_mapa").cast("string"), F.lit(":"),
                                  F.col("longitude_mapa").cast("string")).alias("pid"))
    points = pos.select(F.col("pid").alias("id"), "lat", "lon").distinct()
    station_edges = pos.select(F.concat(F.lit("s:"), F.col("cnpj")).alias("src"), F.col("pid").alias("dst"))
    edges = station_edges.unionByName(proximity_links(points, max_metres))
    nodes = station_edges.select(F.col("src").alias("node")).unionByName(points.select(F.col("id").alias("node")))
    labels = connected_components(nodes, edges)
    stations = (labels.where(F.col("node").startswith("s:"))
                .select(F.expr("substring(node, 3)").alias("cnpj"), "label"))
    clusters = stations.groupBy("label").agg(F.min("cnpj").alias("cluster_id"),
                                             F.count(F.lit(1)).alias("cluster_size"))
    return (stations.join(clusters, "label").where(F.col("cluster_size") >= 2)
            .select("cnpj", "cluster_id", "cluster_size"))
