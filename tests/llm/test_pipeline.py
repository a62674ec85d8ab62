"""The corpus pipeline from raw documents to sequences; all texts are made up."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.helpers import documents, prose


def run(spark, folder, docs):
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    return corpus_pipeline.run(spark, str(folder)).collect()


@pytest.mark.parametrize("extra", [(), ("mixed_place", "turn")])
def test_survivors_are_packed_whole(spark, tmp_path, extra):
    long = prose(1, 20_000)
    rows = [
        (1, long, "a"), (2, long.replace(" ", "  ", 5), "b"),  # equal but for white space
        (3, long + " end", "b"),  # nearly equal
        (4, prose(4, 49), "a"),  # too short
        (5, "again and again " * 40, "a"),  # repeats itself
        (6, None, "a"), (7, "", None),
        (8, prose(8, 60), None), (9, prose(9, 900), "b"), (10, prose(10, 50), "a"),
    ]
    pieces = run(spark, tmp_path, documents(spark, rows).withColumns({name: F.lit("theirs") for name in extra}))
    tokens = defaultdict(int)
    for piece in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert piece.start == tokens[piece.doc_id]
        tokens[piece.doc_id] += piece.length
    assert set(tokens) == {1, 8, 9, 10}
    assert all(piece.doc_tokens == tokens[piece.doc_id] for piece in pieces)


def test_no_documents(spark, tmp_path):
    assert run(spark, tmp_path, documents(spark, [])) == []
