"""Pack tokenized documents into training sequences using online, bounded-space best-fit bin packing.

Each task keeps a fixed number of open windows (bins). A document piece goes into the best-fitting window;
if none fits, the fullest window is emitted to free a slot. Windows still open when their tasks finish
are merged with the same algorithm, from a bounded number of tasks at a time.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from headrace.llm.frames import make_batch_builder, slices, sanitize_text
from headrace.llm.tokens import Encoder
from headrace.operators.evaluation import repartition_if_small
from headrace.operators.python_rows import map_batches
from headrace.session import materialize

PIECE_SCHEMA = "doc long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long, open int"
ID_BYTES = 4
# A sequence id encodes the merge level, the packer id within that level, and a serial number.
SERIAL_BITS, PACKER_BITS = 30, 27


class _Piece(NamedTuple):
    doc: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes

    def part(self, start: int, end: int) -> _Piece:
        token_bytes = self.ids[ID_BYTES * start : ID_BYTES * end]
        return self._replace(
            start=self.start + start,
            length=len(token_bytes) // ID_BYTES,
            ids=token_bytes,
        )


class _PackingConfig(NamedTuple):
    sequence_tokens: int
    open_windows: int
    max_padding: int


class _BestFitPacker:
    """Best-fit packer with a bounded number of windows, stored as ``(remaining capacity, sequence id, pieces)``, fullest first."""

    def __init__(self, config: _PackingConfig, level: int, packer_id: int) -> None:
        self._settings = config
        self._open = []
        self._rows = []
        self._ids = count((level << PACKER_BITS | packer_id) << SERIAL_BITS)

    def add(self, piece: _Piece) -> None:
        for start in range(0, piece.length, self._settings.sequence_tokens):
            self._place(piece.part(start, start + self._settings.sequence_tokens))

    def _place(self, piece: _Piece) -> None:
        best_index = bisect_left(self._open, (piece.length,))
        if best_index == self._settings.open_windows:
            remaining, sequence_id, pieces = self._open.pop(0)
            if remaining > self._settings.max_padding:
                pieces.append(piece.part(0, remaining))
                piece = piece.part(remaining, piece.length)
            self._emit(sequence_id, pieces, is_open=False)
            best_index = bisect_left(self._open, (piece.length,))
        fits = best_index < len(self._open)
        remaining, sequence_id, pieces = (
            self._open.pop(best_index)
            if fits
            else (self._settings.sequence_tokens, next(self._ids), [])
        )
        pieces.append(piece)
        if remaining == piece.length:
            self._emit(sequence_id, pieces, is_open=False)
        else:
            insort(self._open, (remaining - piece.length, sequence_id, pieces))

    def top_up(self) -> None:
        """Fill windows that would exceed ``max_padding`` with pieces taken from the emptiest windows."""
        while len(self._open) > 1:
            remaining, sequence_id, pieces = self._open.pop(0)
            while remaining > self._settings.max_padding and self._open:
                source_remaining, source_id, source_pieces = self._open.pop()
                piece = source_pieces.pop()
                pieces.append(piece.part(0, remaining))
                if piece.length > remaining:
                    source_pieces.append(piece.part(remaining, piece.length))
                if source_pieces:
                    self._open.append(
                        (source_remaining + pieces[-1].length, source_id, source_pieces)
                    )
                remaining -= pieces[-1].length
            self._emit(sequence_id, pieces, is_open=False)

    def close(self, leave_open: bool) -> None:
        for remaining, sequence_id, pieces in self._open:
            self._emit(sequence_id, pieces, leave_open)
        self._open = []

    def _emit(self, sequence_id: int, pieces: Iterable[_Piece], is_open: bool) -> None:
        offset = 0
        for piece in pieces:
            self._rows.append((*piece, sequence_id, offset, int(is_open)))
            offset += piece.length

    def take_emitted(self) -> dict[str, list]:
        rows, self._rows = self._rows, []
        column_names = [*_Piece._fields, "sequence_id", "offset", "open"]
        return {name: [row[i] for row in rows] for i, name in enumerate(column_names)}


def pack_sequences(
    docs: DataFrame,
    tokenizer: str,
    *,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    sequence_tokens: int = 2048,
    open_windows: int = 64,
    max_padding: int = 8,
    fan_in: int = 64,
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and pack the token ids into sequences of at most ``sequence_tokens``.

    Args:
        tokenizer: A ``tokenizers`` file, given as an absolute path or a file name in ``TOKENIZER_DIR``.
        max_padding: A window with more remaining capacity than this is filled with a prefix of a piece before it
            is emitted. Set it to ``sequence_tokens`` to split only documents longer than a sequence.
        fan_in: Number of packers whose open windows are merged by one task.

    Returns:
        One row per piece with its document's integer id, ``start`` (token offset in the document), ``length``,
        ``doc_tokens``, ``ids`` (little-endian 32-bit token ids), ``sequence_id`` and ``offset`` in that sequence.
        Each token belongs to exactly one piece, and sequences have no gaps. Sequence ids are not consecutive.

    A null or empty text yields only ``end_id``. Each row is a separate document, even if its id is null or
    duplicated. Ties between windows go to the oldest. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    if sequence_tokens < 1 or open_windows < 1 or max_padding < 0 or fan_in < 2:
        raise ValueError(
            "Packing needs room for a token, an open window, no negative padding and a fan-in of two."
        )
    config = _PackingConfig(sequence_tokens, open_windows, max_padding)
    build_batch = make_batch_builder(PIECE_SCHEMA)
    encode = Encoder(docs.sparkSession, tokenizer, end_id)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _BestFitPacker(config, 0, TaskContext.get().partitionId())
        for batch in batches:
            for row_slice in slices(batch["text"]):
                encoded = encode(batch["text"][row_slice])
                for row, doc_id in enumerate(batch["doc"][row_slice].to_pylist()):
                    token_ids = encoded.row(row).astype("<u4")
                    packer.add(
                        _Piece(
                            doc_id,
                            0,
                            len(token_ids),
                            len(token_ids),
                            token_ids.tobytes(),
                        )
                    )
                yield build_batch(packer.take_emitted())
        packer.close(leave_open=True)
        yield build_batch(packer.take_emitted())

    texts = repartition_if_small(
        docs.select(
            F.col(id_col).cast("long").alias("doc"),
            sanitize_text(text_col).alias("text"),
        )
    )
    # Materialize each level so that a task retry cannot produce a different packing from the one the next level read.
    pieces = result = materialize(
        map_batches(texts, pack_partition, StructType.fromDDL(PIECE_SCHEMA)),
        "pieces",
        by="open",
    )
    packer_id = F.shiftright("sequence_id", SERIAL_BITS).bitwiseAND(2**PACKER_BITS - 1)
    for level in count(1):
        open_pieces = pieces.where("open = 1").withColumn(
            "merger", F.floor(packer_id / fan_in)
        )
        is_last_level = open_pieces.where("merger > 0").isEmpty()
        merged = _repack_leftovers(open_pieces, config, level, is_last_level)
        pieces = merged if is_last_level else materialize(merged, "pieces", by="open")
        result = result.union(pieces)
        if is_last_level:
            return (
                result.where("open = 0").drop("open").withColumnRenamed("doc", id_col)
            )


def _repack_leftovers(
    open_pieces: DataFrame, config: _PackingConfig, level: int, is_last_level: bool
) -> DataFrame:
    """Repack the pieces in each ``merger`` group, longest first (best-fit decreasing)."""
    build_batch = make_batch_builder(PIECE_SCHEMA)

    def repack_group(pieces: pa.Table) -> pa.Table:
        packer = _BestFitPacker(config, level, pieces["merger"][0].as_py())
        pieces = pieces.sort_by(
            [
                ("length", "descending"),
                ("sequence_id", "ascending"),
                ("offset", "ascending"),
            ]
        )
        for values in zip(*[pieces[name].to_pylist() for name in _Piece._fields]):
            packer.add(_Piece(*values))
        if is_last_level:
            packer.top_up()
        packer.close(leave_open=not is_last_level)
        return pa.table(build_batch(packer.take_emitted()))

    return open_pieces.groupBy("merger").applyInArrow(repack_group, PIECE_SCHEMA)
