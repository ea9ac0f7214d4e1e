"""Merkle manifests of document tables, with a proof for every document.

Every document is a leaf; each group of documents (such as a language) has a
tree, and a tree over the groups' roots gives the root of the table.  A level
is built by a slot pivot: conditional aggregates spread the children of a
node into ``fanout`` columns.  Joining these columns gives the node's digest,
and joining all but a child's own column gives that child's siblings.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltide.operators.running import running_totals
from voltide.sources.store import Workspace

FANOUT = 8
_PROOF = "array<struct<before: string, after: string>>"


def leaf_digest(values: Sequence[Column]) -> Column:
    """SHA-256 of the values, each as UTF-8 length, colon and value, or a hyphen for null."""
    def coded(value):
        text = value.cast("string")
        return F.when(value.isNull(), "-").otherwise(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text))

    return F.sha2(F.concat(*[coded(v) for v in values]), 256)


def folded(digest: Column, proof: Column) -> Column:
    """The root that follows from a leaf's digest and its siblings, level by level."""
    return F.aggregate(proof, digest, lambda below, level: F.sha2(F.concat(level["before"], below, level["after"]), 256))


def _slots(fanout: int) -> list[str]:
    return [f"slot_{k}" for k in range(fanout)]


def _siblings(slot: Column, fanout: int) -> Column:
    """The digests left and right of a child, from its parent's slot columns."""
    left = F.concat_ws("", *[F.when(slot > k, F.col(name)) for k, name in enumerate(_slots(fanout))])
    right = F.concat_ws("", *[F.when(slot < k, F.col(name)) for k, name in enumerate(_slots(fanout))])
    return F.struct(left.alias("before"), right.alias("after"))


def _grow(nodes: DataFrame, fanout: int, work: Workspace, name: str) -> tuple[list[DataFrame], DataFrame]:
    """All levels above ``nodes(tree, position, width, digest)``, as one row per parent, and the root of each tree.

    ``width`` is the number of nodes that the tree has on this level.
    """
    levels, roots = [], nodes.where("width = 1")
    widest = nodes.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        slot = F.col("position") % fanout
        wide = nodes.where("width > 1").groupBy("tree", "width", F.floor(F.col("position") / fanout).alias("parent")).agg(
            *[F.max(F.when(slot == k, F.col("digest"))).alias(column) for k, column in enumerate(_slots(fanout))])
        levels.append(work.save(wide, name))
        nodes = levels[-1].select("tree", F.col("parent").alias("position"), F.ceil(F.col("width") / fanout).alias("width"),
                                  F.sha2(F.concat_ws("", *_slots(fanout)), 256).alias("digest"))
        roots = roots.unionByName(nodes.where("width = 1"))
        widest = -(-widest // fanout)
    return levels, roots.select("tree", "digest")


def _with_proofs(leaves: DataFrame, levels: list[DataFrame], above: DataFrame, fanout: int) -> DataFrame:
    """``leaves(tree, position, ...)`` with their ``proof``; ``above(tree, proof)`` leads on from each tree's root.

    Proofs grow from the top, so a level's rows only carry what lies above their parents.
    """
    def reached(children, level, higher):
        """``children`` with the slot columns of their parent and the proof from there on."""
        held = level.drop("width")
        if higher is None:
            held = held.withColumn("higher", F.lit(None).cast(_PROOF))
        else:
            held = held.join(higher, ["tree", "parent"], "left")
        return children.join(held, ["tree", "parent"], "left").join(above.withColumnRenamed("proof", "above"), "tree")

    def proof(slot):
        return F.when(F.col("slot_0").isNull(), F.col("above")).otherwise(
            F.concat(F.array(_siblings(slot, fanout)), F.coalesce("higher", "above")))

    parent, slot = F.floor(F.col("position") / fanout), F.col("position") % fanout
    higher = None
    for level, below in zip(reversed(levels[1:]), reversed(levels[:-1])):
        nodes = below.where(F.col("width") > fanout).select("tree", F.col("parent").alias("position")).withColumn("parent", parent)
        higher = reached(nodes, level, higher).select("tree", F.col("position").alias("parent"), proof(slot).alias("higher"))
    leaves = leaves.withColumn("parent", parent)
    if not levels:
        return leaves.join(above, "tree").drop("parent")
    return (reached(leaves, levels[0], higher).withColumn("proof", proof(slot))
            .drop("parent", "higher", "above", *_slots(fanout)))


def merkle_manifest(docs: DataFrame, columns: Sequence[str], group: str = "lang", doc_id: str = "doc_id",
                    received: Mapping[str, str] | None = None, fanout: int = FANOUT) -> DataFrame:
    """The digest of every document, its group's root, the table's root and the proof that leads there.

    A leaf is the digest of the named ``columns``.  Documents of a group stand
    in the order of their ids (null first; rows with equal ids by digest, so
    repeated rows are leaves of their own), groups in the order of their
    names (null first).  Runs of ``fanout`` digests make a parent until one
    is left.  An empty table has no rows and no root.

    ``received`` maps columns to columns of ``docs`` that hold the values as
    they arrived elsewhere; ``folded_root`` is the root that follows from
    them and the proof, and ``verified`` says whether it is the table's.

    Returns ``doc_id``, ``leaf``, ``subroot``, ``root``, ``proof`` (per level
    the digests before and after the node), ``folded_root`` and ``verified``.
    """
    work = Workspace(docs.sparkSession, "manifest")
    arrived = received or {}
    leaves = work.save(docs.select(
        F.col(doc_id).alias("doc"), F.coalesce(F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")).alias("tree"),
        leaf_digest([F.col(c) for c in columns]).alias("digest"),
        leaf_digest([F.col(arrived.get(c, c)) for c in columns]).alias("arrived")), "digests")
    widths = leaves.groupBy("tree").agg(F.count("*").alias("width"))
    leaves = work.save(running_totals(leaves, ["tree"], ["doc", "digest", "arrived"], {"position": F.lit(1)}, work)
                       .join(widths, "tree"), "leaves")
    work.drop("digests", "ranged-position")
    levels, subroots = _grow(leaves.select("tree", "position", "width", "digest"), fanout, work, "levels")

    groups = work.save(subroots.select(F.lit("all").alias("of"), F.col("tree").alias("name"), "digest"), "subroots")
    groups = (running_totals(groups, ["of"], ["name"], {"position": F.lit(1)}, work).withColumnRenamed("of", "tree")
              .withColumn("width", F.lit(groups.count())))
    groups = work.save(groups, "groups")
    upper, root = _grow(groups.select("tree", "position", "width", "digest"), fanout, work, "upper-levels")
    top = root.select("tree", F.array().cast(_PROOF).alias("proof"))
    above = work.save(_with_proofs(groups, upper, top, fanout).join(root.withColumnRenamed("digest", "root"), "tree")
                      .select(F.col("name").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"), "group-proofs")
    proven = _with_proofs(leaves, levels, above.select("tree", "proof"), fanout).join(above.drop("proof"), "tree")
    return (proven.withColumn("folded_root", folded(F.col("arrived"), F.col("proof")))
            .select(F.col("doc").alias(doc_id), F.col("digest").alias("leaf"), "subroot", "root", "proof", "folded_root",
                    (F.col("folded_root") == F.col("root")).alias("verified")))


def proof_digest(proof: Column) -> Column:
    """SHA-256 of all digests of a proof, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(proof, lambda level: F.concat(level["before"], level["after"])), ""), 256)
