"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

DOCUMENTS_SCHEMA = {
    "doc_id": "bigint",
    "text": "string",
    "lang": "string",
    "source": "string",
    "n_chars": "bigint",
}

SYLLABLES = {
    "aa": "ta ko mi ru sen ba lo di".split(),
    "bb": "schü ver ung keit öl pf zwi eng".split(),
    "cc": "при вет да мо ско ва ле ний".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "x",
    "1234 !?",
    " two  spaces,\r\n\n a\x0btab\tand an end ",
    "no break   em\u0085next　wide é à ß",
    "漢字のテキスト 🙂🙂 é İ \x00",
    "▁marked▁ <|endoftext|> <s> <0x41> it's",
]

# Column names that operators use internally, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "row id rank score digest size shard kept removed edit start bands key a.b".split()
)


def generate_words(rng: Random, n_words: int, lang: str = "aa") -> list[str]:
    """Generate random words in a synthetic language."""
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(n_words)
    ]


def generate_sentences(rng: Random, n_sentences: int, lang: str = "aa") -> str:
    """Generate random sentences of ten words each."""
    sentences = (" ".join(generate_words(rng, 10, lang)) for _ in range(n_sentences))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def generate_long_text() -> str:
    """Generate a text longer than the chunk size that tasks process at a time."""
    return generate_sentences(Random(99), 28_000)


def create_documents_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from rows of ID, text, and optional language and source."""

    def build_row(doc_id, text, lang=None, source=None):
        return doc_id, text, lang, source, None if text is None else len(text)

    return create_df(spark, DOCUMENTS_SCHEMA, [build_row(*row) for row in rows])


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names and an unorderable map, which operators must tolerate."""
    extra_columns = [F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit(1), F.lit(2)).alias("unorderable")
    )
