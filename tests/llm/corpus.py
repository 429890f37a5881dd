"""Synthetic documents and shared test helpers. All words are generated from random syllables."""

import os
import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tests.plans import physical_plan

SYLLABLES = {
    "aa": "ka ki ku ta to na ni mo ru shi wa yo".split(),
    "bb": "str ung ein sch ber keit ach pf or el ü tz".split(),
    "cc": "los que ción ra ez do ña mi por va gu í".split(),
    "dd": "ст ра но ви ко ли же ды му че".split(),
}


def prose(seed: object, num_words: int = 60, lang: str = "aa") -> str:
    rng = random.Random(f"{lang}{seed}")
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )
    return " ".join(words)


def create_df(
    spark: SparkSession, rows: list[tuple], schema_ddl: str = "doc_id long, text string"
) -> DataFrame:
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal 'own' columns to test name collisions: `names`, `_passing_0` and `a.b`."""
    return df.select(
        "*", *(lit("own").alias(name) for name in (*names, "_passing_0", "a.b"))
    )


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = physical_plan(df)
    assert not any(keyword in plan for keyword in ("Python", "Pandas", "Arrow"))


def build_reference_tokenizer(filename: str = "byte_bpe_50k.json") -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], filename))
    tokenizer.encode_special_tokens = True
    return tokenizer
