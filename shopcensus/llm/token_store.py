"""Token ids stored as ORC files in ascending document order.

Each row is one document. The ids in a stripe form a single integer stream, which ORC run-length
encodes and bit-packs. Stripes are independent, so Spark can read one file with several tasks. Reads
that filter on `doc_id` skip stripes using min/max statistics, and skip row groups within a stripe
using the row index and its Bloom filters.
"""

import zlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, xxhash64

from shopcensus.llm.batches import limit_arrow_batch_size
from shopcensus.llm.frames import set_default_conf
from shopcensus.llm.tokens import encode_documents
from shopcensus.operators.groups import SkewAwareGroups
from shopcensus.sources.scratch import materialize

_SCHEMA = "doc_id long, n_tokens long, ids array<int>"
# Spark's default assumes short rows and would buffer thousands at once, at eight bytes per id.
_ROW_BATCH_SIZE = 128


def write_tokens(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    stripe_bytes: int = 16 * 2**20,
    index_stride: int = 1000,
) -> None:
    """Tokenize each full `text`, append `end_id` and write the ids to the new directory `path`.

    In file name order, the files hold ascending ranges of `doc_id`, with nulls first. A null or
    empty text is encoded as just `end_id`. Rows with duplicate ids are all written, ordered by text
    hash. Other columns are ignored, and empty input gives an empty store.
    """
    set_default_conf(
        docs.sparkSession, "spark.sql.orc.columnarWriterBatchSize", _ROW_BATCH_SIZE
    )
    sort_keys = [col("doc_id"), xxhash64("text")]
    # Range partitioning samples its input, so sort first to avoid encoding the texts twice.
    sorted_docs = (
        docs.select("doc_id", "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    options = {
        "compression": "zstd",
        # This format version uses RLE v2, which supports bit-packing.
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": _ROW_BATCH_SIZE,
        "orc.create.index": True,
        "orc.row.index.stride": index_stride,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    encode_documents(sorted_docs, end_id, tokenizer_path).write.options(**options).orc(
        path
    )


def read_tokens(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read the `doc_id`, `n_tokens` and `ids` of all stored documents, or only those in `doc_ids`.

    Filters on `doc_id` are pushed down to the ORC indexes.
    """
    set_default_conf(spark, "spark.sql.orc.columnarReaderBatchSize", _ROW_BATCH_SIZE)
    tokens = spark.read.schema(_SCHEMA).orc(path)
    return (
        tokens if doc_ids is None else tokens.filter(col("doc_id").isin(list(doc_ids)))
    )


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace `ids` with their CRC-32 checksum and number the rows in read order."""
    row_offset = 0
    for batch in batches:
        ids, offsets = (
            batch["ids"].values.to_numpy().astype("<u4"),
            batch["ids"].offsets.to_numpy(),
        )
        checksums = [
            zlib.crc32(ids[start:stop]) for start, stop in zip(offsets, offsets[1:])
        ]
        row_numbers = pa.array(range(row_offset, row_offset + len(batch)), pa.int64())
        row_offset += len(batch)
        checksummed = batch.drop_columns("ids").append_column(
            "ids_crc32", pa.array(checksums, pa.int64())
        )
        yield checksummed.append_column("row", row_numbers)


def token_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a store and return each document's checksum and `start` offset in the token stream.

    `ids_crc32` is computed over the document's `n_tokens` ids as little-endian 32-bit integers.
    Rows with duplicate ids are ordered by their position in the files.
    """
    limit_arrow_batch_size(spark)
    file_position = expr("_metadata.file_name AS file"), expr(
        "_metadata.file_block_start AS at"
    )
    schema = (
        "doc_id long, n_tokens long, file string, at long, ids_crc32 long, row long"
    )
    checksums = (
        read_tokens(spark, path)
        .select("*", *file_position)
        .mapInArrow(_compute_checksums, schema)
    )
    running_totals = SkewAwareGroups.all_crowded().running_sum(
        materialize(checksums, "checksums"),
        ["doc_id", "file", "at", "row"],
        col("n_tokens"),
    )
    return running_totals.selectExpr(
        "doc_id", "running - n_tokens AS start", "n_tokens", "ids_crc32"
    )
