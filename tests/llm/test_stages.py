"""Steps that hand on documents keep every other column as it came. Texts are made up for the test."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from staffline.llm import mixing, quality, repeats, simhash

CLASHING = ["size", "target", "copies", "row_number", "found", "repeats", "whole", "rest", "fingerprint", "kept"]


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghijk", k=6)) for _ in range(900)]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 200))) for _ in range(40)]
    texts += [texts[0], texts[1] + " more", None, ""]
    rows = [(i, text, "ab"[i % 2], *(f"{c} {i}" for c in CLASHING)) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, f"doc_id long, text string, source string, {', '.join(f'`{c}` string' for c in CLASHING)}")


@pytest.mark.parametrize("stage", ["quality", "near duplicates", "repeated strings", "source mix"])
def test_other_columns_stay(docs, stage):
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    steps = {
        "quality": lambda: quality.good_documents(docs, labels), "near duplicates": lambda: simhash.one_of_each(docs),
        "repeated strings": lambda: repeats.without_repeats(docs), "source mix": lambda: mixing.mix_of_documents(docs),
    }
    out = steps[stage]()
    assert out.columns == docs.columns
    rows = out.collect()
    assert len({r.doc_id for r in rows}) > 20
    for r in rows:
        assert [r[c] for c in CLASHING] == [f"{c} {r.doc_id}" for c in CLASHING]
