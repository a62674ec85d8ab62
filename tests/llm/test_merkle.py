"""Manifests and proofs against a tree built node by node."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from shiftwise.llm import merkle
from tests.llm.helpers import ODD_TEXTS, clashing, documents, prose


def hashed(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return hashed(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def tree(leaves):
    """The root, and the siblings of each leaf level by level."""
    nodes, members, siblings = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(nodes) > 1:
        upper, upper_members = [], []
        for first in range(0, len(nodes), 16):
            run = range(first, min(first + 16, len(nodes)))
            for i in run:
                for m in members[i]:
                    siblings[m] += [nodes[j] for j in run if j != i]
            upper.append(hashed(*[nodes[i] for i in run]))
            upper_members.append([m for i in run for m in members[i]])
        nodes, members = upper, upper_members
    return nodes[0], siblings


def expected(rows):
    """leaf, subroot, root and siblings of each (doc_id, source, lang, n_chars, text)."""
    sources = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r))):
        sources.setdefault(row[1], []).append(row)
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(*r) for r in sources[s]]) for s in order}
    root, above = tree([trees[s][0] for s in order])
    return sorted(
        (str(row[0]), leaf(*row), trees[s][0], root, "".join(own + rest))
        for s, rest in zip(order, above) for row, own in zip(sources[s], trees[s][1])
    )


def shown(found):
    return sorted((str(r.doc_id), r.leaf, r.subroot, r.root, r.proof.replace("*", "").replace("/", "")) for r in found)


@pytest.mark.parametrize("levels", [1, 3])
def test_equals_a_plain_tree(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle, "LEVELS", levels)
    monkeypatch.setattr(merkle, "SUBTREE", 16 ** levels)
    sizes = {"big": 300, "b": 17, "": 16, None: 33, "é": 1, "z": 2} | {f"s{i}": 1 for i in range(40)}
    rows = [(i * 7 % 1000, prose(i, 3), source) for i, source in enumerate(s for s, n in sizes.items() for _ in range(n))]
    rows += [(2000 + i, text, "odd") for i, text in enumerate(ODD_TEXTS)]
    rows += [(5, "same id", "b"), (5, "same id", "b"), (None, "no id", "b")]
    docs = documents(spark, rows).repartition(7)
    found = merkle.verify(clashing(docs), {}).collect()
    assert shown(found) == expected([tuple(r) for r in docs.select(*merkle.COLUMNS).collect()])
    assert all(r.folded_root == r.root == merkle.fold(r.leaf, r.proof) for r in found)


def test_changed_documents_are_noticed(spark):
    docs = documents(spark, [(i, text, "a" if i % 3 else None) for i, text in enumerate(["As", "is", None, "", "e" * 99])])
    came = F.when(F.col("doc_id") == 0, "as").when(F.col("doc_id") == 2, "").otherwise(F.col("text"))
    found = merkle.verify(docs.withColumn("came", came), {"text": "came"}).collect()
    assert {r.doc_id for r in found if r.folded_root != r.root} == {0, 2}


def test_one_document_and_none(spark):
    docs = documents(spark, [(1, "only", "a")])
    only = merkle.verify(docs, {}).first()
    assert only.leaf == only.subroot == only.root == only.folded_root and only.proof == ""
    assert merkle.verify(docs.limit(0), {}).collect() == []
