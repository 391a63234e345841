"""Store token ids in binary shards that can be memory-mapped for training.

A dataset is a directory containing a Parquet ``index``, with one row per document segment, and
four NumPy files per shard under ``shards``:

* ``<shard>.ids.npy``: the packed matrix, with one padded sequence per row;
* ``<shard>.lengths.npy``: the number of non-padding tokens in each row;
* ``<shard>.cu_seqlens.npy``: cumulative segment lengths over the flattened matrix, as expected by
  variable-length attention kernels. Each row's padding is a separate segment;
* ``<shard>.positions.npy.zst``: a matrix of position ids, which restart at 0 in each segment and are 0 for
  padding. It is as large as the token ids when uncompressed, but compresses to almost nothing.

The index is committed last and determines which shards belong to the dataset. Writes are idempotent: shard
names include a content hash and files are published by rename, so a retried task only rewrites identical files.
"""

from __future__ import annotations

import io
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession

from snowtrawl.llm.arrays import lengths_to_bounds, concat_ranges, row_numbers
from snowtrawl.llm.best_fit import best_fit_decreasing
from snowtrawl.llm.subwords import TokenizedBatch, map_tokenized_partitions
from snowtrawl.llm.tasks import Batches, Columns, map_partitions
from snowtrawl.sources.files import Folder
from snowtrawl.sources.table import Table

INDEX_TABLE = Table(
    "index",
    {
        "doc_id": "bigint",
        "start": "bigint",
        "length": "bigint",
        "doc_tokens": "bigint",
        "shard": "string",
        "sequence_nr": "bigint",
        "offset": "bigint",
    },
)

_SEGMENTS_PER_BATCH = 512


@dataclass(frozen=True)
class ShardLayout:
    """Output layout settings. A shard is closed after the batch that reaches its token or document limit."""

    sequence_length: int = 2048
    end_id: int = 1
    pad_id: int = 0
    shard_tokens: int = 1 << 22
    shard_documents: int = 1 << 17


class ShardFiles:
    """Reads and writes shard arrays on a file system that every task must be able to access through PyArrow."""

    def __init__(self, uri: str):
        self._uri = uri.replace("s3a://", "s3://", 1)

    def write(self, name: str, array: np.ndarray) -> None:
        fs, directory = FileSystem.from_uri(self._uri)
        fs.create_dir(directory)
        temp_path = f"{directory}/.{uuid.uuid4().hex}-{name}"
        with fs.open_output_stream(temp_path, compression="detect") as stream:
            np.save(stream, array)
        fs.move(temp_path, f"{directory}/{name}")

    def read(self, name: str) -> np.ndarray:
        fs, directory = FileSystem.from_uri(self._uri)
        with fs.open_input_stream(
            f"{directory}/{name}", compression="detect"
        ) as stream:
            return np.load(io.BytesIO(stream.read()))


def write_token_shards(
    documents: DataFrame,
    path: str,
    layout: ShardLayout = ShardLayout(),
    *,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize and pack all documents into a new dataset on shared storage, and return its index.

    Each task packs its own documents using best-fit decreasing, so there is no shuffle. Only documents
    longer than a sequence are split, into full sequences and a remainder; no tokens are dropped. The index
    records each segment's ``start`` and ``length`` within the ``doc_tokens`` tokens of ``doc_id``, and its
    ``shard``, row (``sequence_nr``) and column (``offset``).

    Null or empty text is encoded as just ``end_id``. Rows with a null or duplicate ``doc_id`` are written
    as usual, and other columns are ignored. Empty input produces an empty index and no shards.
    """
    spark = documents.sparkSession
    write_partition = partial(
        _write_shards, ShardFiles(Folder(spark, path).uri("shards")), layout
    )
    INDEX_TABLE.save(
        map_tokenized_partitions(
            documents, write_partition, INDEX_TABLE.ddl, tokenizer_path, layout.end_id
        ),
        f"{path}/index",
    )
    return INDEX_TABLE.load(spark, [f"{path}/index"])


def read_segments(spark: SparkSession, path: str) -> DataFrame:
    """Read a dataset's index and add each segment's token ``ids``, encoded as little-endian uint32."""
    read_partition = partial(
        _read_segments, ShardFiles(Folder(spark, path).uri("shards"))
    )
    return map_partitions(
        INDEX_TABLE.load(spark, [f"{path}/index"]),
        read_partition,
        f"{INDEX_TABLE.ddl}, ids binary",
    )


def _write_shards(
    files: ShardFiles, layout: ShardLayout, batches: Iterator[TokenizedBatch]
) -> Iterator[Columns]:
    seq_len = layout.sequence_length
    for shard_index, shard in enumerate(_gather_shards(layout, batches)):
        doc_lengths = np.diff(shard.bounds)
        num_segments = -(-doc_lengths // seq_len)
        doc_indices = row_numbers(lengths_to_bounds(num_segments))
        starts = concat_ranges(0, num_segments) * seq_len
        lengths = np.minimum(doc_lengths[doc_indices] - starts, seq_len)
        rows, offsets = best_fit_decreasing(lengths, seq_len)
        arrays = _build_shard_arrays(layout, shard.ids, lengths, rows, offsets)
        digest = xxhash.xxh64_hexdigest(
            arrays["ids.npy"], seed=xxhash.xxh64_intdigest(arrays["cu_seqlens.npy"])
        )
        shard_name = f"{shard.partition:06d}-{shard_index:04d}-{digest}"
        for suffix, array in arrays.items():
            files.write(f"{shard_name}.{suffix}", array)
        yield {
            "doc_id": shard.doc_ids.take(doc_indices),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths[doc_indices],
            "shard": pa.repeat(shard_name, len(rows)),
            "sequence_nr": rows,
            "offset": offsets,
        }


def _gather_shards(
    layout: ShardLayout, batches: Iterator[TokenizedBatch]
) -> Iterator[TokenizedBatch]:
    for first_batch in batches:
        buffer, num_tokens, num_documents = (
            [first_batch],
            len(first_batch.ids),
            len(first_batch.doc_ids),
        )
        while (
            num_tokens < layout.shard_tokens and num_documents < layout.shard_documents
        ):
            if (batch := next(batches, None)) is None:
                break
            buffer.append(batch)
            num_tokens = num_tokens + len(batch.ids)
            num_documents = num_documents + len(batch.doc_ids)
        yield TokenizedBatch(
            first_batch.partition,
            pa.concat_arrays([batch.doc_ids for batch in buffer]),
            np.concatenate([batch.ids for batch in buffer]),
            lengths_to_bounds(
                np.concatenate([np.diff(batch.bounds) for batch in buffer])
            ),
        )


def _build_shard_arrays(
    layout: ShardLayout,
    ids: np.ndarray,
    lengths: np.ndarray,
    rows: np.ndarray,
    offsets: np.ndarray,
) -> dict[str, np.ndarray]:
    seq_len = layout.sequence_length
    packed_ids = np.full((rows.max() + 1, seq_len), layout.pad_id, ids.dtype)
    position_range = np.arange(seq_len, dtype=np.min_scalar_type(seq_len))
    positions = np.zeros(packed_ids.shape, position_range.dtype)
    for segment, row, offset in zip(
        np.split(ids, np.cumsum(lengths)[:-1]), rows.tolist(), offsets.tolist()
    ):
        packed_ids[row, offset : offset + len(segment)] = segment
        positions[row, offset : offset + len(segment)] = position_range[: len(segment)]
    row_bounds = np.arange(0, packed_ids.size + 1, seq_len)
    return {
        "ids.npy": packed_ids,
        "lengths.npy": np.bincount(rows, lengths).astype(np.int32),
        "cu_seqlens.npy": np.union1d(
            row_bounds, rows * seq_len + offsets + lengths
        ).astype(np.int32),
        "positions.npy.zst": positions,
    }


def _read_segments(files: ShardFiles, batches: Batches) -> Iterator[Columns]:
    # A shard's segments are contiguous in the index, so caching one shard is enough.
    read_cached = lru_cache(maxsize=1)(files.read)
    for batch in batches:
        for start in range(0, len(batch), _SEGMENTS_PER_BATCH):
            chunk = batch.slice(start, _SEGMENTS_PER_BATCH)
            locations = zip(
                *chunk.select(["shard", "sequence_nr", "offset", "length"])
                .to_pydict()
                .values()
            )
            segments = (
                read_cached(f"{shard}.ids.npy")[row, offset : offset + length]
                for shard, row, offset, length in locations
            )
            ids = [segment.astype("<u4").tobytes() for segment in segments]
            yield {**dict(zip(chunk.column_names, chunk.columns)), "ids": ids}
