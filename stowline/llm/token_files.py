"""Storage for a tokenized corpus: range-coded blocks of token ids in ascending ``doc_id`` order.

Each file is a shard that covers one ``doc_id`` range. Parquet is only the container, with one row
per block: it provides Spark's atomic commit, support for any file system and splittable reads. The
columns other than ``block`` form an index that can be read without decoding any blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession

from stowline.llm.arrays import to_binary_array, lengths_to_offsets
from stowline.llm.documents import doc_id, sanitize_text
from stowline.llm.range_coder import CorruptBlock, decode_block, encode_block
from stowline.llm.tasks import BATCH_BYTES, Columns, map_batches, rebatch_by_text_size
from stowline.llm.tokens import Vocabulary
from stowline.sources.storage import escape_glob

IDS_PER_BLOCK = 3 << 20

_BLOCK_SCHEMA = (
    "shard int, start_in_shard bigint, n_ids bigint,"
    " doc_ids array<bigint>, lengths array<bigint>, block binary"
)
# By default Parquet checks the row group size only every 100 rows, but each row here is megabytes.
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_token_files(
    docs: DataFrame, path: str, vocabulary: Vocabulary, block_ids: int = IDS_PER_BLOCK
) -> None:
    """Tokenize documents and write their token ids to the new directory ``path``.

    A block holds whole documents and is flushed once it reaches ``block_ids`` tokens. A null or
    empty text is stored as just the end-of-document token. Null ``doc_id`` values sort first, ties
    are broken by a hash of the text, and duplicate rows are preserved. Empty input produces a
    directory with no blocks.
    """
    sorted_df = (
        docs.select(doc_id(), sanitize_text())
        .selectExpr("doc_id", "xxhash64(text) AS tie", "text")
        .repartitionByRange("doc_id", "tie")
        .sortWithinPartitions("doc_id", "tie")
    )
    blocks_df = map_batches(
        sorted_df, partial(_encode_shard, vocabulary, block_ids), _BLOCK_SCHEMA
    )
    blocks_df.write.options(**_PARQUET_WRITE_OPTIONS).parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents in ``path`` as ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

    ``start`` is the document's global token offset, and ``ids`` are little-endian 32-bit integers.
    Only one total per shard is collected to the driver. A corrupt block fails the job.
    """
    blocks_df = spark.read.schema(_BLOCK_SCHEMA).parquet(escape_glob(path))
    totals = dict(sorted(blocks_df.groupBy("shard").sum("n_ids").collect()))
    starts = spark.sparkContext.broadcast(
        dict(zip(totals, accumulate(totals.values(), initial=0)))
    )
    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return map_batches(blocks_df, partial(_decode_blocks, starts), schema)


def _encode_shard(
    vocabulary: Vocabulary, block_ids: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    shard, start = TaskContext.get().partitionId(), 0
    batch_iter = rebatch_by_text_size(batches, min(block_ids, BATCH_BYTES))
    while True:
        doc_ids, lengths, chunks, n_ids = [], [], [], 0
        while n_ids < block_ids and (batch := next(batch_iter, None)) is not None:
            ids, offsets = vocabulary.encode(batch["text"])
            doc_ids += batch["doc_id"].to_pylist()
            lengths += np.diff(offsets).tolist()
            chunks.append(ids)
            n_ids += len(ids)
        if not chunks:
            return
        yield [shard], [start], [n_ids], [doc_ids], [lengths], [
            encode_block(np.concatenate(chunks))
        ]
        start += n_ids


def _decode_blocks(
    shard_starts: Broadcast[dict[int, int]], batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        for index in range(len(batch)):
            (row,) = batch.slice(index, 1).to_pylist()
            ids = decode_block(row["block"])
            offsets = lengths_to_offsets(row["lengths"])
            if not len(ids) == offsets[-1] == row["n_ids"]:
                raise CorruptBlock(
                    f"a block of shard {row['shard']} does not match its index"
                )
            start = shard_starts.value[row["shard"]] + row["start_in_shard"]
            yield row["doc_ids"], start + offsets[:-1], row["lengths"], to_binary_array(
                ids, offsets
            )
