"""Small document tables for the corpus operators; all texts are made up for the tests."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, row string, size string, doc string, score string"


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abdeilmnorst") for _ in range(pick.randint(2, 8))) for _ in range(n))


def docs(spark, texts: dict[int | None, str | None] | list, sources: str = "ab"):
    """Documents with extra columns whose names clash with those that operators use inside."""
    pairs = list(texts.items()) if isinstance(texts, dict) else texts
    rows = [(i, t, "en", sources[k % len(sources)], len(t or ""), "x", "y", "z", None) for k, (i, t) in enumerate(pairs)]
    return spark.createDataFrame(rows, DOCS)
