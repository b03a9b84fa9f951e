"""Store token ids as Arrow files of fixed-length sequences that a trainer can memory-map.

A shard is an Arrow IPC file: a stream of record batches with a footer that indexes them. Each row is one
sequence, with these columns:

``input_ids``   a fixed-size list of token ids; documents are packed across sequence boundaries
``mask``        a fixed-size list of bits, false for the padding at the end of a shard
``documents``   the documents that start in this sequence: ``doc_id``, ``offset`` and ``n_tokens``

Every batch in a shard except the last has the same row count, so a sequence can be located by division.
The Parquet table ``manifest`` lists the shards in order. Unlisted shards are orphan files from
failed attempts and are not part of the dataset.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headrace.llm.arrays import RaggedArray
from headrace.llm.frames import make_batch_builder, slices, sanitize_text
from headrace.llm.tokens import Encoder
from headrace.operators.python_rows import map_batches
from headrace.sources.filesystem import Folder, task_file_system

MANIFEST_SCHEMA = (
    "shard long, file string, n_documents long, n_tokens long, n_sequences long"
)
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"
DOCUMENT_START_TYPE = pa.struct(
    [("doc_id", pa.int64()), ("offset", pa.int64()), ("n_tokens", pa.int64())]
)
# Length of the text prefix in the range partitioning key. It affects neither the order nor the content of the output.
RANGE_BOUND_CHARS = 16


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer: str,
    *,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = 2048,
    batch_sequences: int = 256,
    shards: int | None = None,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and write the token ids in ascending order of integer document id.

    Each task writes the shard for one range of document ids. The manifest is written last, which makes
    the commit atomic. Raises ``FileExistsError`` if ``folder`` already has a manifest.

    Args:
        folder: An output folder that executors can access through PyArrow: shared disk, HDFS or an object store.
        tokenizer: A ``tokenizers`` file, given as an absolute path or relative to ``TOKENIZER_DIR``.
        shards: The number of shards. By default Spark sizes the partitions as for any other shuffle.

    Returns:
        The manifest, with each shard's ``file``, counts, ``first_token`` and ``first_sequence``.

    A null or empty text produces only ``end_id``. Each row is a separate document: rows that share an id
    are ordered by text, and null ids sort first. Other columns are ignored. Empty input produces no shards.
    """
    spark = docs.sparkSession
    output_dir = Folder(spark, folder)
    if output_dir.exists("manifest"):
        raise FileExistsError(f"{folder} holds token files already.")
    root_uri = output_dir.uri()
    encode = Encoder(spark, tokenizer, end_id)
    build_batch = make_batch_builder(MANIFEST_SCHEMA)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice] for batch in batches for row_slice in slices(batch["text"])
        )
        tokenized_chunks = ((chunk["doc"], encode(chunk["text"])) for chunk in chunks)
        sequences = _sequence_batches(
            tokenized_chunks, encode.dtype, sequence_tokens, batch_sequences
        )
        if (first_batch := next(sequences, None)) is None:
            return
        shard_id = TaskContext.get().partitionId()
        file_name = f"tokens-{shard_id:06d}-{uuid.uuid4().hex}.arrow"
        totals = np.zeros(3, np.int64)
        filesystem, path = task_file_system(root_uri)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(
            f"{path}/{file_name}"
        ) as sink, pa.ipc.new_file(sink, first_batch.schema) as writer:
            for batch in chain([first_batch], sequences):
                writer.write_batch(batch)
                totals += (
                    len(batch["documents"].flatten()),
                    batch["mask"].flatten().true_count,
                    len(batch),
                )
        counts = dict(zip(["n_documents", "n_tokens", "n_sequences"], totals[:, None]))
        yield build_batch({"shard": [shard_id], "file": [file_name], **counts})

    texts = docs.select(
        F.col(id_col).cast("long").alias("doc"), sanitize_text(text_col).alias("text")
    )
    # The text prefix lets rows with the same id span partitions, so many null ids spread over several shards.
    partition_cols = [F.col("doc"), F.substring("text", 1, RANGE_BOUND_CHARS)]
    partitioned = (
        texts.repartitionByRange(shards, *partition_cols)
        if shards
        else texts.repartitionByRange(*partition_cols)
    )
    manifest = map_batches(
        partitioned.sortWithinPartitions("doc", "text"),
        write_shard,
        StructType.fromDDL(MANIFEST_SCHEMA),
    )
    # This unpartitioned window processes only one row per shard.
    cumulative_window = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, 0
    )
    count_cols = {"first_token": "n_tokens", "first_sequence": "n_sequences"}
    offset_cols = {
        offset_col: F.sum(count_col).over(cumulative_window) - F.col(count_col)
        for offset_col, count_col in count_cols.items()
    }
    manifest.withColumns(offset_cols).write.parquet(f"{output_dir.path}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read the manifest of the shards that ``write_token_files`` wrote to ``folder``."""
    return spark.read.schema(
        f"{MANIFEST_SCHEMA}, first_token long, first_sequence long"
    ).parquet(f"{folder}/manifest")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global token offset ``start``, ``n_tokens`` and little-endian 32-bit ``ids``."""
    root_uri = Folder(spark, folder).uri()
    build_batch = make_batch_builder(DOCUMENT_SCHEMA)

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            with TokenShard(f"{root_uri}/{entry['file']}") as shard:
                for doc_ids, start, token_ids in shard.documents():
                    token_bytes = RaggedArray(
                        token_ids.values.astype("<u4"), token_ids.offsets
                    ).to_bytes()
                    starts = entry["first_token"] + start + token_ids.offsets[:-1]
                    yield build_batch(
                        {
                            "doc_id": doc_ids,
                            "start": starts,
                            "n_tokens": token_ids.sizes,
                            "ids": token_bytes,
                        }
                    )

    manifest = read_manifest(spark, folder).select("file", "first_token")
    return map_batches(
        manifest.repartition(max(1, manifest.count())),
        read_shards,
        StructType.fromDDL(DOCUMENT_SCHEMA),
    )


class TokenShard:
    """Random-access reader for the sequences of one shard. Local files are memory-mapped for zero-copy reads."""

    def __init__(self, uri: str) -> None:
        filesystem, path = task_file_system(uri)
        self._source = (
            pa.memory_map(path)
            if isinstance(filesystem, fs.LocalFileSystem)
            else filesystem.open_input_file(path)
        )
        self._reader = pa.ipc.open_file(self._source)
        self._batch_sequences = len(self._reader.get_batch(0))
        self.sequence_tokens = self._reader.schema.field("input_ids").type.list_size

    def __enter__(self) -> TokenShard:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_batch_idx = self._reader.num_record_batches - 1
        return last_batch_idx * self._batch_sequences + len(
            self._reader.get_batch(last_batch_idx)
        )

    def __getitem__(self, index: int) -> tuple[np.ndarray, pa.BooleanArray]:
        """Return the token ids and mask of the sequence at ``index``."""
        batch_idx, row_idx = divmod(range(len(self))[index], self._batch_sequences)
        row = self._reader.get_batch(batch_idx)[row_idx : row_idx + 1]
        return row["input_ids"].flatten().to_numpy(), row["mask"].flatten()

    def tokens(self, start: int, end: int) -> np.ndarray:
        """Return the shard's token ids in ``[start, end)``, which may span sequences and batches."""
        tokens_per_batch = self._batch_sequences * self.sequence_tokens
        chunks = []
        for batch_idx in range(
            start // tokens_per_batch, (end - 1) // tokens_per_batch + 1
        ):
            token_ids = (
                self._reader.get_batch(batch_idx)["input_ids"].flatten().to_numpy()
            )
            chunks.append(
                token_ids[
                    max(start - batch_idx * tokens_per_batch, 0) : end
                    - batch_idx * tokens_per_batch
                ]
            )
        return np.concatenate(chunks)

    def documents(self) -> Iterator[tuple[pa.Array, int, RaggedArray]]:
        """For each batch in which documents start, yield their ids, the first one's token offset, and their tokens."""
        start = 0
        for batch_idx in range(self._reader.num_record_batches):
            doc_ids, _, sizes = (
                self._reader.get_batch(batch_idx)["documents"].flatten().flatten()
            )
            if len(sizes):
                offsets = np.append(0, sizes.to_numpy().cumsum())
                yield doc_ids, start, RaggedArray(
                    self.tokens(start, start + offsets[-1]), offsets
                )
                start += int(offsets[-1])


def _sequence_batches(
    chunks: Iterable[tuple[pa.Array, RaggedArray]],
    dtype: np.dtype,
    sequence_tokens: int,
    batch_sequences: int,
) -> Iterator[pa.RecordBatch]:
    """Pack a stream of tokenized documents into batches of ``batch_sequences`` sequences."""
    tokens_per_batch = sequence_tokens * batch_sequences
    token_ids = np.zeros(0, dtype)
    doc_ids = pa.array([], pa.int64())
    starts = np.zeros(0, int)
    sizes = np.zeros(0, int)
    for chunk in chain(chunks, [None]):
        if chunk:
            doc_ids = pa.concat_arrays([doc_ids, chunk[0]])
            chunk_tokens = chunk[1]
            starts = np.append(starts, len(token_ids) + chunk_tokens.offsets[:-1])
            sizes = np.append(sizes, chunk_tokens.sizes)
            token_ids = np.append(token_ids, chunk_tokens.values)
        while len(token_ids) >= (tokens_per_batch if chunk else 1):
            n_docs = int(starts.searchsorted(tokens_per_batch))
            padded = np.pad(
                token_ids[:tokens_per_batch],
                (0, -len(token_ids[:tokens_per_batch]) % sequence_tokens),
            )
            fields = [
                doc_ids[:n_docs],
                starts[:n_docs] % sequence_tokens,
                sizes[:n_docs],
            ]
            doc_entries = pa.StructArray.from_arrays(fields, type=DOCUMENT_START_TYPE)
            entry_offsets = starts[:n_docs].searchsorted(
                np.arange(0, len(padded) + 1, sequence_tokens)
            )
            columns = {
                "input_ids": pa.FixedSizeListArray.from_arrays(padded, sequence_tokens),
                "mask": pa.FixedSizeListArray.from_arrays(
                    np.arange(len(padded)) < len(token_ids), sequence_tokens
                ),
                "documents": RaggedArray(doc_entries, entry_offsets).to_arrow(),
            }
            yield pa.record_batch(columns)
            token_ids = token_ids[tokens_per_batch:]
            doc_ids = doc_ids[n_docs:]
            starts = starts[n_docs:] - tokens_per_batch
            sizes = sizes[n_docs:]
