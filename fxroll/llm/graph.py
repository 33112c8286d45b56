"""Connected components of a table of links, and tables written to cut lineage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxroll.session import run_dir, settings

#: Shuffle files would otherwise fill the executors' disks until the driver happens to collect garbage.
DROP_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the cluster's shared folder and read it back from there.

    What follows reads files that outlive any executor instead of computing the table again,
    so the shuffle files behind the table are removed as soon as it is written.
    """
    path = f"{run_dir(df.sparkSession, 'tables')}/{name}"
    with settings(df.sparkSession, DROP_SHUFFLES):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node``, ``component``.

    ``links`` has long columns ``a`` and ``b``; direction and repeats do not
    matter. Each round passes labels over the links and then follows a label to
    its own label, so chains shorten fast. Labels stay on the executors.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).filter("a <> b").distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")), "labels")
    while True:
        offered = both.join(labels.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node")).agg(F.min("component").alias("offer"))
        nearer = labels.join(offered, "node").select("node", "component", F.least("component", "offer").alias("near"))
        ahead = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        moved = stored(
            nearer.join(ahead, "near", "left").select("node", F.least("near", "far").alias("component"), (F.col("component") != F.least("near", "far")).alias("moved")),
            "labels")
        labels = moved.select("node", "component")
        if moved.filter("moved").isEmpty():
            return labels
