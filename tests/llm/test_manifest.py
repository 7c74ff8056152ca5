"""The digest tree against a plain one over invented rows, and its answer to damage."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from buyerlens.llm.manifest import BLOCK, folded_root, manifest, proof_digest, record_digest

SCHEMA = "doc_id long, source string, text string, node string, row int, tree string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest("".join(nodes[i:i + 3])) for i in range(0, len(nodes), 3)]
    return nodes[0]


def leaf(row) -> str:
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[0], row[2])))


def built(spark, rows):
    return manifest(spark.createDataFrame(rows, SCHEMA).repartition(5), record_digest(F.col("doc_id"), F.col("text")),
                    keep=("text", "node"))


def test_roots_and_proofs_of_odd_rows(spark):
    # A source of more than one block, one of exactly three, one of a single row, one without a name.
    rows = [(i, "a", f"é\n{i}", "clash", i, None) for i in range(2 * BLOCK + 10)]
    rows += [(None, "b", None, "clash", 1, ""), (None, "b", None, "clash", 1, ""), (1, "b", "", "clash", 1, "")]
    rows += [(7, "", "alone", None, None, None), (9, None, "no source", None, None, None), (8, None, "x", None, None, None)]
    found = built(spark, rows).withColumn("folded", folded_root(F.col("leaf"), F.col("path"))).withColumn(
        "broken", folded_root(F.sha2("leaf", 256), F.col("path"))).withColumn("proof", proof_digest(F.col("path"))).collect()
    subroots = {s: top([leaf(r) for r in sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0))])
                for s in (None, "", "a", "b")}
    assert len(found) == len(rows)
    assert {r.root for r in found} == {top([*subroots.values()])} == {r.folded for r in found}
    assert {r.subroot for r in found} == {*subroots.values()}
    assert all(r.broken != r.root and r.proof == digest("".join(p.left + p.right for p in r.path)) for r in found)
    assert sorted((r.doc_id or -1, r.text or "", r.leaf) for r in found) == sorted(
        (r[0] or -1, r[2] or "", leaf(r)) for r in rows)


def test_one_record_is_its_own_root_and_no_record_has_none(spark):
    alone = built(spark, [(1, "s", "t", None, None, None)]).first()
    assert alone.leaf == alone.subroot == alone.root and alone.path == []
    assert built(spark, []).collect() == []
