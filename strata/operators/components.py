"""Connected components of an undirected graph by randomised contraction.

Every round each vertex hands itself over to the first vertex, in some order, among
itself and its neighbours, and the edges are redrawn between the receivers. Every
other round takes a new random order, so a constant share of the vertices
disappears whatever the shape or labelling of the graph: rounds grow with the
logarithm of the number of vertices, and later ones are small. The rounds between
take the vertices' own order, which finishes at once where groups are linked to
their smallest member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each vertex with the smallest vertex of its component: `vertex, label`.

    Input: `src, dst` of any sortable type; direction, repeats and loops do not
    matter, null ends are ignored, and a vertex without an edge to another one
    does not appear. Runs until no edge is left. Each round's hand-overs are
    checkpointed in the shared folder, which also cuts the lineage.
    """
    both = F.array(F.struct("src", "dst"), F.struct(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = (edges.where("src <> dst").select(F.inline(both)).distinct()
             .withColumn("draw", F.lit(0)).checkpoint(eager=True))
    handed: list[DataFrame] = []
    while not links.isEmpty():
        dst, own = (F.struct(F.when(F.col("draw") % 2 == 1, F.xxhash64("draw", v)).otherwise(0).alias("h"), F.col(v).alias("v"))
                    for v in ("dst", "src"))
        near = links.groupBy("src", "draw").agg(F.min(dst).alias("n"))
        to = near.select(F.col("src").alias("v"), F.least(own, F.col("n"))["v"].alias("to")).checkpoint(eager=True)
        handed.append(to)
        links = (links.join(to.select(F.col("v").alias("src"), F.col("to").alias("a")), "src")
                 .join(to.select(F.col("v").alias("dst"), F.col("to").alias("b")), "dst")
                 .where("a <> b").select(F.col("a").alias("src"), F.col("b").alias("dst"), (F.col("draw") + 1).alias("draw"))
                 .distinct().checkpoint(eager=True))
    if not handed:
        return links.select(F.col("src").alias("vertex"), F.col("dst").alias("label"))
    ended = handed.pop()
    while handed:
        later = ended.select(F.col("v").alias("to"), F.col("to").alias("end"))
        ended = handed.pop().join(later, "to", "left").select("v", F.coalesce("end", "to").alias("to"))
    smallest = ended.groupBy("to").agg(F.min("v").alias("label"))
    return ended.join(smallest, "to").select(F.col("v").alias("vertex"), "label")
