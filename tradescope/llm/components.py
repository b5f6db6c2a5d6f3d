"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradescope.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) of every linked node.

    ``links`` has two long columns ``a`` and ``b``; nulls and self-links are
    ignored. Links are rewired towards each node's smallest neighbour, first for
    larger and then for smaller neighbours, until every node hangs on the
    smallest one of its component. That takes a number of passes logarithmic in
    the component's size, and no pass gathers a node's neighbours in one place.
    """
    edges = materialize(links.where("a <> b").selectExpr("greatest(a, b) AS u", "least(a, b) AS v").distinct())
    mark = _mark(edges)
    while mark[0]:
        edges = materialize(_hang_smaller(_hang_larger(edges)))
        before, mark = mark, _mark(edges)
        if mark == before:
            break
    return edges.selectExpr("u AS node", "v AS component").union(
        edges.selectExpr("v AS node", "v AS component").distinct())


def _mark(edges: DataFrame) -> tuple:
    """Count and order-free checksum of a set of links."""
    return tuple(edges.agg(F.count("*"), F.sum(F.expr("CAST(xxhash64(u, v) AS DECIMAL(38, 0))"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    """Every larger neighbour of a node now hangs on the node's smallest neighbour or the node itself."""
    both = edges.union(edges.select("v", "u").toDF("u", "v"))
    least = both.groupBy("u").agg(F.min("v").alias("least"))
    return (both.where("v > u").join(least, "u")
            .selectExpr("v AS u", "least(u, least) AS v").distinct())


def _hang_smaller(edges: DataFrame) -> DataFrame:
    """A node and its smaller neighbours now hang on the smallest of them."""
    least = edges.groupBy("u").agg(F.min("v").alias("least"))
    moved = edges.join(least, "u").where("v <> least").selectExpr("v AS u", "least AS v")
    return moved.union(least).distinct()
