"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchline.llm.common import stored

#: Links that a task joins at once.
HELD = 1 << 20


def _joined(a: np.ndarray, b: np.ndarray) -> pd.DataFrame:
    """Links (a, b) of all nodes to the least node that these links lead to."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    near, far = place[: len(a)], place[len(a) :]
    least = np.arange(len(nodes))
    while len(near):
        low, high = np.minimum(least[near], least[far]), np.maximum(least[near], least[far])
        np.minimum.at(least, high, low)
        while (least != least[least]).any():
            least = least[least]
        apart = least[near] != least[far]
        near, far = near[apart], far[apart]
    linked = least != np.arange(len(nodes))
    return pd.DataFrame({"a": nodes[linked], "b": nodes[least[linked]]})


def _joined_in_tasks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held: list[pd.DataFrame] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= HELD:
            yield _joined(*(np.concatenate([h[c] for h in held]) for c in "ab"))
            held = []
    if held:
        yield _joined(*(np.concatenate([h[c] for h in held]) for c in "ab"))


def _towards_least(edges: DataFrame, near: str) -> DataFrame:
    """Point the neighbours of every node on side `near` at the least node among them and itself."""
    far = "b" if near == "a" else "a"
    least = edges.groupBy(F.col(near).alias("node")).agg(F.least(F.min(far), F.first(near)).alias("least"))
    moved = edges.join(least, edges[near] == least["node"])
    return moved.select("least", far, near)


def _only_stars(state: DataFrame) -> bool:
    """Whether every node links to one other node, which itself links to none."""
    ends = state.select(F.col("a").alias("node"), F.col("b").alias("to"), F.lit(False).alias("linked"))
    ends = ends.union(state.select("b", F.lit(None).cast("long"), F.lit(True)))
    ends = ends.groupBy("node").agg(F.min("to").alias("least"), F.max("to").alias("most"), F.max("linked").alias("linked"))
    return ends.where("least <> most OR (linked AND least IS NOT NULL)").count() == 0


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b); the component is its least node.

    Each task first joins the links that it reads, which settles all but the
    components that several tasks have links of. For these each round moves links
    towards smaller nodes, first from the larger neighbours of every node and then
    from the smaller ones, until each component is a star around its least node.
    The number of rounds grows with the logarithm of the longest path. No task
    needs all links of one node.
    """

    def joined(links: DataFrame) -> DataFrame:
        return stored(links.mapInPandas(_joined_in_tasks, "a long, b long"), "components")

    state = joined(edges.where("a <> b").select("a", "b"))
    while not _only_stars(state):
        both = state.select("a", "b").union(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _towards_least(both, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = stored(large.where("a <> b"), "components")
        small = _towards_least(large, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        state = joined(stored(small.where("a <> b"), "components"))
    least = state.select(F.col("b").alias("node"), F.col("b").alias("component"))
    return stored(state.select(F.col("a").alias("node"), F.col("b").alias("component")).union(least).distinct(), "components")
