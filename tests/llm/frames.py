"""Small document tables full of odd rows."""

from __future__ import annotations

# Nulls, empty and blank texts, repeated rows, a repeated id, a very long text and characters of several scripts.
ODD = [
    (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "Straße, naïve café! <|endoftext|>  x\x85y İΣ 日本語 🙂"),
    (6, "the same text as another row"), (6, "the same text as another row"), (7, "the same text as another row"),
    (8, "word " * 30_000), (None, "a row without id"), (9, "<s>[INST] \\. \\\\ [/INST]</s>\n" * 3),
]


def odd_documents(spark):
    """The odd rows, with further columns named like results."""
    rows = [(i, t, "x", 1, 2) for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string, bits int, copy int")


def no_documents(spark):
    return odd_documents(spark).where("false")
