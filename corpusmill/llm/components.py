"""Connected components of a link table, for any number of nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpusmill.session import stage_table


def _lowest(pairs: DataFrame) -> DataFrame:
    """Per node ``u`` the smallest node among itself and its neighbours."""
    return pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))


def _round(pairs: DataFrame) -> DataFrame:
    """One large-star and one small-star step: every node hooks its larger,
    then its smaller neighbours to the lowest node it sees."""
    both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
    large = both.join(_lowest(both), "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    large = large.distinct()
    hooked = large.join(_lowest(large), "u").select(F.explode(F.array(
        F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
        F.struct(F.col("u"), F.col("m").alias("v")))).alias("e")).select("e.*")
    return hooked.where("u <> v").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``node, component`` for every linked node but the component's
    smallest one; ``component`` is that smallest node.

    ``links`` has two long columns ``u, v``; order, repeats, self-links and
    nulls do not matter. The number of rounds grows with the logarithm of the
    longest chain. Each round is written to the shared folder, and only a row
    count and a checksum reach the driver.
    """
    pairs = stage_table(
        links.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "components")
    seen = None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or state[0] == 0:
            return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = state
        pairs = stage_table(_round(pairs), "components")
