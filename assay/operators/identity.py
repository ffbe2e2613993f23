"""Identity resolution: customers sharing contact details.

Customers that share an e-mail or phone key are linked to the smallest customer with
that key; connected components of these links are the identities. A key shared by
millions of customers gives one link per customer, never all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from assay.functions import phone_key, with_email_key
from assay.operators.components import component_labels


def shared_email_customers(current: DataFrame, key: str, email: str) -> DataFrame:
    """E-mail keys held by more than one distinct customer, with the count and id range."""
    keyed = with_email_key(current.select(F.col(key).alias("_id"), F.col(email).alias("_e")), "_e")
    per_pair = keyed.where(F.col("email_key").isNotNull()).select("email_key", "_id").distinct()
    per_key = per_pair.groupBy("email_key").agg(
        F.count("*").cast("bigint").alias("customers"),
        F.min("_id").alias("smallest_id"), F.max("_id").alias("largest_id"))
    return per_key.where(F.col("customers") > 1)


def contact_links(feed: DataFrame, key: str, email: str, phone: str) -> DataFrame:
    """Distinct (node, group) pairs: a customer and each e-mail or phone key it used."""
    e = with_email_key(feed.select(F.col(key).alias("node"), F.col(email).alias("_e")), "_e").select(
        "node", F.concat(F.lit("e:"), F.col("email_key")).alias("grp"))
    p = feed.select(F.col(key).alias("node"), F.concat(F.lit("p:"), phone_key(F.col(phone))).alias("grp"))
    return e.unionByName(p).where(F.col("grp").isNotNull()).distinct()


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its connected component.

    ``nodes`` has a column ``node``; ``links`` has ``node`` and ``grp``, and two
    nodes are linked when they share a ``grp``. Returns ``node``, ``label``.
    """
    first = links.groupBy("grp").agg(F.min("node").alias("first"))
    labels = component_labels(links.join(first, "grp").select("node", "first"))
    return nodes.select("node").distinct().join(labels, "node", "left").select(
        "node", F.coalesce("label", "node").alias("label"))


def identity_clusters(feed: DataFrame, key: str, email: str, phone: str) -> DataFrame:
    """Each customer with its cluster id (smallest member) and the cluster's size."""
    nodes = feed.select(F.col(key).alias("node"))
    links = contact_links(feed, key, email, phone)
    labels = connected_components(nodes, links)
    sizes = labels.groupBy("label").agg(F.count("*").cast("bigint").alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias(key), F.col("label").alias("cluster_id"), "cluster_size")
