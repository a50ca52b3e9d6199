"""Connected components of a link table, by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pedalcube.llm.storage import store


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every node that has a link.

    ``links`` has two ``long`` columns ``a`` and ``b``.  Returns ``node`` and
    ``component``, the id of one node of the component.  Links to the node
    itself, repeated links and links with a null are allowed and add nothing.

    Each round points every node at the smallest node among itself and its
    neighbours, and then replaces the nodes of every link by what they point at.
    With ids in no particular order along the links, such as fingerprints, a
    constant share of the nodes goes in each round.  The minimum is combined
    before the shuffle, so that a node with very many links is no burden.
    """
    links = store(links.filter("a <> b").select("a", "b"), "links")
    steps = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        pointers = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
        pointers = store(pointers.select("node", F.least("node", "low").alias("component")), "pointers")
        steps.append(pointers)
        first = pointers.toDF("a", "new_a")
        second = pointers.toDF("b", "new_b")
        moved = links.join(first, "a").join(second, "b").filter("new_a <> new_b")
        links = store(
            moved.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")).distinct(),
            "links",
        )
    if not steps:
        return links.toDF("node", "component")
    found = steps.pop()
    while steps:
        later = found.toDF("component", "final")
        found = (
            steps.pop()
            .join(later, "component", "left")
            .select("node", F.coalesce("final", "component").alias("component"))
        )
        found = store(found, "components")
    return found
