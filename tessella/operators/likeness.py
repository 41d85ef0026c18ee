"""Groups of images that look alike, and splits that keep each group together."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessella.functions.components import components
from tessella.functions.hashing import is_train
from tessella.functions.images import image_bits
from tessella.operators.selection import SPLIT_SEED
from tessella.session import cut_lineage
from tessella.sources.listing import CORPORA_PREFIX, corpus_files

# Images are alike if at most this many of their 64 bits differ.
MAX_DISTANCE = 4
# That many differing bits leave at least three of seven blocks untouched.
BLOCKS = 7


def _shared_blocks(bits: Column, distance: int, blocks: int) -> Column:
    """The blocks that one of any two alike images shares with the other: every
    choice of ``blocks - distance`` blocks, with the other bits blanked."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    keys = []
    for number, chosen in enumerate(combinations(masks, blocks - distance)):
        mask = int.from_bytes(sum(chosen).to_bytes(8, "big"), "big", signed=True)
        keys.append(F.struct(F.lit(number).alias("choice"), bits.bitwiseAND(F.lit(mask)).alias("kept")))
    return F.array(*keys)


def alike_bits(prints: DataFrame, distance: int = MAX_DISTANCE, blocks: int = BLOCKS) -> DataFrame:
    """Pairs ``a < b`` of the distinct ``bits`` within each corpus that differ in 1 to
    ``distance`` places.

    Only bits that share enough whole blocks are compared, which misses no pair."""
    distinct = prints.select("corpus", "bits").distinct()
    keyed = distinct.select("*", F.explode(_shared_blocks(F.col("bits"), distance, blocks)).alias("key"))
    left, right = (keyed.select("corpus", "key", F.col("bits").alias(side)) for side in ("a", "b"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return left.join(right, ["corpus", "key"]).where((F.col("a") < F.col("b")) & near).select("corpus", "a", "b").distinct()


def group_alike_images(listing: DataFrame, distance: int = MAX_DISTANCE, prefix: str = CORPORA_PREFIX) -> DataFrame:
    """Every valid image with ``group_path``, the first path of its group: images of
    one corpus linked by a chain of alike ones, whatever their classes.

    Images with equal bits are one node, named by its first path, so thousands of
    copies of one image cost no more than two."""
    files = corpus_files(listing, prefix)
    prints = files.select("path", "corpus", "class_name", image_bits(F.col("content")).alias("bits"))
    prints = cut_lineage(prints.where("bits is not null"))
    nodes = prints.groupBy("corpus", "bits").agg(F.min("path").alias("node"))
    ends = [nodes.select("corpus", F.col("bits").alias(side), F.col("node").alias(f"node_{side}")) for side in ("a", "b")]
    links = alike_bits(prints, distance).join(ends[0], ["corpus", "a"]).join(ends[1], ["corpus", "b"])
    grouped = components(links.select(F.col("node_a").alias("a"), F.col("node_b").alias("b")))
    named = nodes.join(grouped, "node", "left").select(
        "corpus", "bits", F.coalesce("component", "node").alias("group_path")
    )
    return prints.join(named, ["corpus", "bits"]).select("path", "corpus", "class_name", "group_path")


def split_without_leaks(
    listing: DataFrame, train: float = 0.8, test: float = 0.2, seed: str = SPLIT_SEED, prefix: str = CORPORA_PREFIX
) -> DataFrame:
    """Every valid image as a 'train' or 'test' row, near copies always on one side.

    The side is drawn by the seeded hash of the group's first path, so it depends on
    no other group.  One large group goes to one side whole, and may then tip the
    shares of the two sides."""
    side = F.when(is_train(F.col("group_path"), train, test, seed), F.lit("train")).otherwise(F.lit("test"))
    return group_alike_images(listing, prefix=prefix).select("*", side.alias("split"))
