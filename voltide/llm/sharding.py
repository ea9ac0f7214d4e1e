"""K-d tree sharding: shards of equal size that are close in metadata.

The tree is split recursively.  Each node is cut along the metadata dimension
in which it is widest, at the weighted median of its bytes.  Medians come
from histograms that are refined around the cut, so a split is a few
aggregations over the whole node and never a sort in one task.  Documents
with equal texts are one point, so copies stay together.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from voltide.sources.store import default_store, save_and_reload

#: Points with more than this share of a node's bytes are placed one by one, so that a cut beside them stays exact.
HEAVY = 1e-3
#: A cut is refined until it is off by at most this share of the node's bytes, or no finer cut exists.
TOLERANCE = 1e-4
BIN_BITS, KEY_BITS = 12, 60
#: Rows in the units that slots are numbered in.
SLOT_ROWS = 100_000


@dataclass
class _Node:
    """A tree node: its shard range, and while it is cut, the key range that still holds the median."""

    first: int
    shards: int
    weight: float = 0
    dimension: str = ""
    low: int = 0
    bits: int = KEY_BITS
    below: float = 0
    heavy: list = field(default_factory=list)

    @property
    def wanted(self) -> float:
        return self.weight * (self.shards // 2) / self.shards


def _by_node(nodes: dict[int, _Node], value, otherwise) -> Column:
    out = F
    for k, node in nodes.items():
        out = out.when(F.col("node") == k, value(node))
    return out.otherwise(otherwise) if nodes else F.lit(otherwise)


def _split(points: DataFrame, nodes: dict[int, _Node], dimensions: list[str]) -> DataFrame:
    """Cut every node with more than one shard; adds each point's new node."""
    inner = {k: n for k, n in nodes.items() if n.shards > 1}
    inside = points.where(F.col("node").isin(list(inner)))
    spans = inside.groupBy("node").agg(F.sum("size").alias("weight"),
                                       *[(F.max(d) - F.min(d)).alias(d) for d in dimensions]).collect()
    for r in spans:
        node = inner[r.node]
        node.weight = r.weight
        node.dimension = max(dimensions, key=lambda d: r[d])
    inner = {k: n for k, n in inner.items() if n.weight}
    # The dimension's value leads the key, and a hash of the text orders equal values.
    value = _by_node(inner, lambda n: F.col(n.dimension), None)
    key = (F.shiftleft((value * ((1 << 30) - 1)).cast("long"), 30)
           + F.shiftrightunsigned(F.xxhash64("text_key", "node"), 34))
    keyed = points.withColumn("key", key)
    heavy = _by_node(inner, lambda n: F.lit(float(n.weight * HEAVY)), None)
    for r in keyed.where(F.col("size") > heavy).select("node", "text_key", "key", "size").collect():
        inner[r.node].heavy.append(r)
    light = keyed.where(F.col("size") <= heavy)

    placed = {}
    for k, node in inner.items():
        # Heavy points go left in key order as far as they fit; the cut of the light points makes up the rest.
        for r in sorted(node.heavy, key=lambda r: (r.key, r.text_key)):
            left = node.below + r.size <= node.wanted
            node.below += r.size if left else 0
            placed[k, r.text_key] = left
    open_nodes = dict(inner)
    while open_nodes:
        width = {k: max(n.bits - BIN_BITS, 0) for k, n in open_nodes.items()}
        low = _by_node(open_nodes, lambda n: F.lit(n.low), None)
        shift = _by_node(open_nodes, lambda n: F.lit(max(n.bits - BIN_BITS, 0)), None)
        step = F.expr("shiftright(offset, width)")
        found = (light.where(F.col("node").isin(list(open_nodes)))
                 .select("node", "size", (F.col("key") - low).alias("offset"), shift.alias("width"),
                         _by_node(open_nodes, lambda n: F.lit(1 << n.bits), None).alias("range"))
                 .where("offset >= 0 and offset < range").groupBy("node", step.alias("bin")).agg(F.sum("size").alias("size")))
        bins = {}
        for r in found.collect():
            bins.setdefault(r.node, []).append((r.bin, r.size))
        for k, node in list(open_nodes.items()):
            crossing = None
            start = node.low
            for at, size in sorted(bins.get(k, [])):
                if node.below + size > node.wanted:
                    crossing = (at, size)
                    break
                node.below += size
                node.low = start + ((at + 1) << width[k])
            if crossing:
                node.low = start + (crossing[0] << width[k])
            node.bits = width[k]
            if not crossing or crossing[1] <= TOLERANCE * node.weight or not width[k]:
                if crossing and node.below + crossing[1] - node.wanted < node.wanted - node.below:
                    node.low += 1 << width[k]
                del open_nodes[k]

    right = F.col("key") >= _by_node(inner, lambda n: F.lit(n.low), None)
    # At most 1 / HEAVY rows a node.
    heavy_points = points.sparkSession.createDataFrame(
        [(k, text_key, not left) for (k, text_key), left in placed.items()], "node int, text_key bigint, heavy_right boolean")
    keyed = keyed.join(F.broadcast(heavy_points), ["node", "text_key"], "left")
    right = F.coalesce("heavy_right", right)
    for k, node in inner.items():
        half = node.shards // 2
        nodes[k] = _Node(node.first, half)
        nodes[node.first + half] = _Node(node.first + half, node.shards - half)
    move = _by_node(inner, lambda n: F.lit(n.shards // 2), 0)
    return keyed.withColumn("node", F.when(right, F.col("node") + move).otherwise(F.col("node"))).drop("key", "heavy_right")


def shard_documents(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None, doc_id: str = "doc_id",
                    text: str = "text", metadata: tuple[str, ...] = ("source", "lang")) -> DataFrame:
    """Assign every document to a shard of nearly equal size.

    Give the number of ``shards``, or ``target_bytes`` for each.  A
    document's size is its UTF-8 bytes plus 1.  Dimensions are the least id
    of a text's copies, the logarithm of its length, and the named metadata
    columns, whose values (nulls too) are spread by a hash; a text's copies
    take the least value of theirs.  Copies of one text share a shard.

    Returns ``doc_id``, ``size``, ``text_crc32``, ``shard`` (from 0) and
    ``slot``, the document's gapless number in its shard.
    """
    spark = docs.sparkSession
    store = default_store(spark)
    spread = [F.coalesce(F.crc32(F.col(c).cast("string").cast("binary")) / float(1 << 32), F.lit(0.0)).alias(f"by_{k}")
              for k, c in enumerate(metadata)]
    raw = F.coalesce(F.col(text), F.lit("")).cast("binary")
    rows = save_and_reload(docs.select(
        F.col(doc_id).alias("doc"), (F.coalesce(F.octet_length(text), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(raw).alias("text_crc32"), F.xxhash64(raw).alias("text_key"), *spread), store, "document-sizes")
    total = rows.agg(F.sum("size").alias("size"), F.min("doc").alias("low"), F.max("doc").alias("high"), F.count("*").alias("n")).first()
    if shards is None:
        shards = max(1, round((total["size"] or 0) / target_bytes))
    names = ["by_id", "by_length", *[f"by_{k}" for k in range(len(metadata))]]
    spanned = max(float((total["high"] or 0) - (total["low"] or 0)), 1.0)
    points = rows.groupBy("text_key").agg(
        F.coalesce((F.min("doc") - (total["low"] or 0)) / spanned, F.lit(0.0)).alias("by_id"),
        (F.log2(F.max("size").cast("double")) / 40).alias("by_length"),
        *[F.min(n).alias(n) for n in names[2:]], F.sum("size").alias("size"), F.lit(0).alias("node"))
    nodes = {0: _Node(0, shards)}
    points = save_and_reload(points, store, "shard-points")
    while any(n.shards > 1 for n in nodes.values()) and total["n"]:
        points = save_and_reload(_split(points, nodes, names), store, "shard-points")

    units = max(1, -(-total["n"] // (SLOT_ROWS * shards)))
    placed = (rows.join(points.select("text_key", F.col("node").alias("shard")), "text_key")
              .withColumn("unit", F.pmod(F.xxhash64("doc", "text_key"), F.lit(units))))
    counts = placed.groupBy("shard", "unit").count()
    offsets = counts.select("shard", "unit", (F.sum("count").over(Window.partitionBy("shard").orderBy("unit")) - F.col("count")).alias("before"))
    number = F.row_number().over(Window.partitionBy("shard", "unit").orderBy("doc", "text_key"))
    return (placed.withColumn("number", number).join(offsets, ["shard", "unit"])
            .select(F.col("doc").alias(doc_id), "size", "text_crc32", "shard", (F.col("before") + F.col("number") - 1).alias("slot")))


def document_shards(spark: SparkSession, data: str) -> DataFrame:
    """All documents in eight shards of nearly equal bytes."""
    placed = shard_documents(spark.read.parquet(f"{data}/documents.parquet"), shards=8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
