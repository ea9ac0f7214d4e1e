"""Merkle manifests against a plain recursive version.  All texts are made up for the tests."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from voltide.llm.manifest import merkle_manifest, proof_digest

COLUMNS = ["doc_id", "lang", "text"]
SCHEMA = "doc_id long, lang string, text string, received string, position int, tree string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[1], text)])


def climb(nodes, fanout):
    """The root over ``nodes`` and each node's siblings per level, as (before, after)."""
    if len(nodes) == 1:
        return nodes[0], [[]]
    runs = [nodes[k:k + fanout] for k in range(0, len(nodes), fanout)]
    root, upper = climb([digest(*run) for run in runs], fanout)
    return root, [[("".join(run[:k]), "".join(run[k + 1:])), *above] for run, above in zip(runs, upper) for k in range(len(run))]


def plain_manifest(rows, fanout):
    groups = defaultdict(list)
    for row in rows:
        groups[row[1]].append((row[0] is not None, row[0], leaf(row, row[2]), leaf(row, row[3])))
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: (sorted(groups[g]), climb([x[2] for x in sorted(groups[g])], fanout)) for g in names}
    root, upper = climb([trees[g][1][0] for g in names], fanout)
    out = []
    for name, above in zip(names, upper):
        members, (subroot, proofs) = trees[name]
        for (_, doc, own, arrived), proof in zip(members, proofs):
            fold = arrived
            for before, after in proof + above:
                fold = digest(before, fold, after)
            out.append((doc, own, subroot, root, digest(*[s for level in proof + above for s in level]), fold, fold == root))
    return sorted(out, key=repr)


@pytest.mark.parametrize("fanout", [2, 8])
def test_manifest_equals_a_recursive_one(spark, fanout):
    long_text = "word é " * 50_000
    rows = [(k, "ab"[k % 7 == 0], f"Text {k}", f"Text {k}" if k % 3 else f"text {k}", 1, "x") for k in range(70)]
    rows += [(100, None, None, None, 1, "x"), (101, "alone", "", "", None, None), (102, "é", long_text, long_text, 1, "x"),
             (103, "a", "same", "same", 1, "x"), (103, "a", "same", "same", 1, "x"), (None, "a", "no id", "no id", 1, "x")]
    found = merkle_manifest(spark.createDataFrame(rows, SCHEMA), COLUMNS, received={"text": "received"}, fanout=fanout)
    found = found.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("proof")), "folded_root", "verified")
    assert sorted([tuple(r) for r in found.collect()], key=repr) == plain_manifest(rows, fanout)


def test_one_document_is_its_own_root_and_no_documents_have_none(spark):
    one = merkle_manifest(spark.createDataFrame([(1, "a", "t", "t", 1, "x")], SCHEMA), COLUMNS).first()
    assert one.root == one.subroot == one.leaf and one.proof == [] and one.verified
    assert merkle_manifest(spark.createDataFrame([], SCHEMA), COLUMNS).count() == 0
