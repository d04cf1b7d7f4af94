"""Helpers for building small synthetic test corpora."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import sample_folder
from tests.tables import make_arrow_table, make_df

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\x0b\x0c\r ",
    "one",
    "  two  words  ",
    "Zürich ZÜRICH 東京 🙂    x \u0085 İK",
    "nul \x00 and\x00\x00 controls \x1c\x1f\x7f",
    "line\r\nline\r\n\nline\r\n",
    "it's we'll 12345 3.14 <s> </s> <unk> <0x41>",
    "a" * 3000,
    "ab " * 1500,
]

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key blob bits word digest copies rank count counts verdict verdict_fences signal value bucket "
    "weight spans kept shard slot group row tie position length piece ids class_id _slice secrets"
).split()


def prose(words: int, seed: int, vocabulary: int = 5000) -> str:
    """Generate text from random three-syllable words, twelve per line."""
    syllables = [consonant + vowel for consonant in "bdfgklmnprst" for vowel in "aeiou"]
    rng = random.Random(seed)
    word_ids = [rng.randrange(vocabulary) * 37 for _ in range(words)]
    tokens = [
        "".join(syllables[n // 60**place % 60] for place in range(3)) for n in word_ids
    ]
    return "\n".join(
        " ".join(tokens[start : start + 12]) for start in range(0, words, 12)
    )


def make_document_rows(texts) -> list[tuple]:
    """Build full document rows from texts, (id, text) or (id, text, lang, source) tuples."""
    rows = [
        item if isinstance(item, tuple) else (doc_id, item)
        for doc_id, item in enumerate(texts)
    ]
    rows = [row if len(row) == 4 else (*row, "en", "web") for row in rows]
    return [(*row, None if row[1] is None else len(row[1])) for row in rows]


def documents(spark: SparkSession, texts) -> DataFrame:
    return make_df(spark, DOCUMENTS_SCHEMA, make_document_rows(texts)).coalesce(3)


def write_documents(folder, texts) -> str:
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, make_document_rows(texts)),
        folder / "documents.parquet",
    )
    return str(folder)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def read_sample_table(name: str, scale: str = "sf0.001") -> pa.Table:
    return pq.read_table(f"{sample_folder(scale)}/{name}.parquet")


def read_sample_texts(scale: str = "sf0.001") -> dict[int, str]:
    table = read_sample_table("documents", scale)
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


def collect_by_id(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    assert len(rows) == len({row[0] for row in rows})
    return {row[0]: row for row in rows}
