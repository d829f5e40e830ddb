"""Small test corpora. All texts, including the corrupted ones, are synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from roadledger.llm.corpus import DOCUMENTS_SCHEMA, LABELS_SCHEMA, PAGES_SCHEMA

_SYLLABLES = "ka lo mi ne su ta ri vo be du fa gi".split()
VOCABULARY = [a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in _SYLLABLES]

# Output and intermediate column names used by the operators.
CONFLICTING_COLUMNS = """
    score predicted kept size copies target n set_id count row rank length piece offset weight
    sketch host path rule verdict token basket wrapper n_words n_tokens _fields _row _report _plan
    _verdict _wanted _source _doc_id _host _wrapper _basket _best _frequent _rare leaf tree address
    proof tag key phrase occurrences blob holder spans
""".split()


def prose(rng: random.Random, num_words: int) -> str:
    """Generate random text with eight words per sentence and three sentences per line."""
    words = rng.choices(VOCABULARY, k=num_words)
    sentences = [
        " ".join(words[i : i + 8]).capitalize() + "." for i in range(0, num_words, 8)
    ]
    return "\n".join(
        " ".join(sentences[i : i + 3]) for i in range(0, len(sentences), 3)
    )


def edge_case_texts() -> list[str | None]:
    rng = random.Random(1)
    duplicate_text = prose(rng, 80)
    return [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "One",
        "one two three",
        "a a a a a a a a",
        "  Leading and trailing  \n\n",
        "ÉCOLE école İ ΟΔΟΣ no\u00a0break wide\u3000space e\u0301 \u0301x 😀😀 中文。 \x00\x1c\x85",
        "same line.\nsame line.\n\n\nsame line.\r\n<|endoftext|> it's 12345, #1 & <b>|</b> 50%",
        "x" * 30_000,
        duplicate_text,
        duplicate_text,
        duplicate_text.upper(),
        prose(rng, 60_000),
    ]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    case_map = (
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase) if lower else {}
    )
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(case_map))


def to_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table, filling missing trailing columns with nulls."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(rows, schema), schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMNS})


def write_corpus(data_dir: Path, documents=(), pages=(), labels=()) -> str:
    tables = {
        "documents": (documents, DOCUMENTS_SCHEMA),
        "pages": (pages, PAGES_SCHEMA),
        "labels": (labels, LABELS_SCHEMA),
    }
    for name, (rows, schema) in tables.items():
        pq.write_table(to_arrow_table(rows, schema), data_dir / f"{name}.parquet")
    return str(data_dir)
