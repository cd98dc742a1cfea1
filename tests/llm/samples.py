"""Small synthetic corpora and related test helpers."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "ÉCOLE école İstanbul ΟΔΟΣ straße K",
    "no break wide　space\x1cfile\x85next   x",
    "emoji 👩‍👩‍👧 and 漢字かな交じり文 ẹ́ \x00 nul",
    "it's they'LL !!'s <|endoftext|> a  <|endoftext|>  b <|startoftext|>.\n\nNew,line.\nNext",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    block cell node lower line position text_key finding spans seeds numeric pieces matches ids leaf
    start length offset sequence_id n_words kept p_good component_id n_shingles _ __ docs
""".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate text from random words and stop words, deterministically for a given seed."""
    rng = random.Random(seed)

    def random_word() -> str:
        if rng.random() < 0.3:
            return rng.choice("the of and to in that for with was from this".split())
        letters = "".join(
            rng.choices("abcdefghijklmnopqrstuvwxyzé", k=rng.randint(3, 8))
        )
        return letters + rng.choice(["", "", "", "", "", ",", "."])

    return " ".join(random_word() for _ in range(num_words))


def build_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build documents from (doc_id, text) pairs, with extra columns to expose name collisions."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS}
    )


def build_corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """`texts` numbered from 0, followed by a row without an id, which operators leave out."""
    return build_documents_df(spark, [*enumerate(texts), (None, "a row without an id")])


def read_sample_texts(data_dir: str) -> list[str]:
    """Read the document texts in `data_dir`, ordered by `doc_id`, which starts at 0."""
    return (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )


def collect_by_doc_id(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, ordered by `doc_id`."""
    table = df.select("doc_id", *columns).toArrow().sort_by("doc_id")
    values = [table[name].to_pylist() for name in columns]
    return values[0] if len(columns) == 1 else list(zip(*values))
