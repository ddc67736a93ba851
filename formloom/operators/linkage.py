"""Link records that belong to the same person using connected components."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from formloom.functions.recodes import site_code
from formloom.names import RECORD
from formloom.operators.joins import join_by_key
from formloom.sources.scratch import materialize, scratch_path


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in an edge list to its `root`, the smallest node in its component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge list never grows, a chain of n nodes takes about log n
    iterations, and a node's neighbours are never collected into a list. Each iteration is
    materialized in the scratch folder.
    """
    scratch_dir = scratch_path(edges.sparkSession, "components")
    src, dst = edges.columns
    current_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    current_edges = current_edges.filter("node <> root").distinct()
    for iteration in count():
        current_edges = materialize(current_edges, f"{scratch_dir}/{iteration}")
        if _is_star_forest(current_edges):
            return current_edges
        current_edges = _small_star(_large_star(current_edges))


def _min_root_per_node(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(node_alias)).agg(
        F.min("root").alias("least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    joined = join_by_key(edges, _min_root_per_node(edges, "root"), ["root"])
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_by_key(edges, _min_root_per_node(edges, "node"), ["node"], "inner")
    new_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return joined.select(
        new_node.alias("node"), F.col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node that has a root has no other edge."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n")
    )
    return degrees.filter("has_root = 1 AND n > 1").isEmpty()


def link_records(export: DataFrame, link_field: str) -> DataFrame:
    """Return `person_id` (the person's smallest record id), `n_records` and `n_sites` per record.

    `link_field` holds another record id of the same person. Ids not in the export are ignored.
    """
    records = export.select(RECORD).distinct()
    edges = export.filter(F.col(link_field) != "").select(
        F.col(RECORD).alias("claimant"), F.col(link_field).alias(RECORD)
    )
    components = connected_components(
        join_by_key(edges, records, [RECORD], "left_semi")
    )
    components = components.toDF(RECORD, "person_id")
    other_site = F.nullif(site_code(), site_code("person_id"))
    person_counts = components.groupBy("person_id").agg(
        (F.count("*") + 1).alias("n_records"),
        (F.count_distinct(other_site) + 1).alias("n_sites"),
    )
    linked_records = records.join(components, RECORD, "left").withColumn(
        "person_id", F.coalesce("person_id", RECORD)
    )
    return join_by_key(linked_records, person_counts, ["person_id"]).fillna(
        1, ["n_records", "n_sites"]
    )
