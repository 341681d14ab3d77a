"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ly wh".split(),
    "de": "sch en er ung ein keit ü ö ß tz pf ge be lich ach".split(),
    "ru": "на то по ст ов ен ра ко ни ый ая ть же ль щи".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "x",
    "1234 5678 !!",
    "Twice the same.",
    "Twice the same.",
    "  it's   THEY'RE\tdone \r\n\r\n  ok  ",
    "naïve İstanbul ǅ é   wide　gap \x1c\x85 \x00nul",
    "😀😀 漢字かな交じり文 ~ a~b <|endoftext|> ١٢٣",
]


def generate_text(seed: int, n_words: int, lang: str = "en") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def documents(
    spark: SparkSession, texts: list, ids=None, langs=None, sources=None
) -> DataFrame:
    n_docs = len(texts)
    lengths = [None if text is None else len(text) for text in texts]
    rows = zip(
        ids or range(n_docs),
        texts,
        langs or [None] * n_docs,
        sources or [None] * n_docs,
        lengths,
        strict=True,
    )
    return spark.createDataFrame(list(rows), DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, each set to the literal ``mine``."""
    return docs.withColumns(
        {name: F.lit("mine") for name in ("key", "_key", "count", "a.b", *names)}
    )


def collect_by_id(df: DataFrame) -> dict:
    rows = df.collect()
    rows_by_id = {row.doc_id: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def uses_python_workers(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))
