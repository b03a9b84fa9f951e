from __future__ import annotations

import json
import math
import random
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark import TaskContext

from headrace.llm import jobs, tokens
from headrace.llm.packing import pack_sequences
from headrace.llm.token_files import TokenShard, read_token_files, write_token_files
from tests.llm.corpus import (
    as_bytes,
    checksum,
    documents,
    get_reference_token_ids,
    generate_prose,
)
from tests.support import assert_same_rows, settings, fetch_sql_rows

FRAGMENTS = [
    *"aZ9 \t\n\r.,'<|éİßΣ字😀̸́क़\xa0 \x85\x1c\0",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]


@pytest.mark.parametrize(
    "name", [jobs.PACKING_TOKENIZER, jobs.FILE_TOKENIZER, "prefixed"]
)
def test_encoder_matches_reference_tokenizer_with_small_cache(
    spark, tmp_path, monkeypatch, name
):
    if name == "prefixed":
        config = json.loads(
            tokens.resolve_tokenizer_path(jobs.PACKING_TOKENIZER).read_text()
        )
        config["pre_tokenizer"]["add_prefix_space"] = True
        (name := tmp_path / "prefixed.json").write_text(json.dumps(config))
    monkeypatch.setattr(tokens, "MEMO_SLOTS", 256)
    monkeypatch.setattr(tokens, "MEMO_IDS", 20_000)
    rng = random.Random(7)
    encode = tokens.Encoder(spark, name, 1)
    batches = [
        ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 12))) for _ in range(n)]
        for n in (300, 300, 3000, 300)
    ]
    encoded = [
        ids
        for texts in [*batches, [""]]
        for ids in encode(pa.array(texts)).to_arrow().to_pylist()
    ]
    assert encoded == get_reference_token_ids(name, [*sum(batches, []), ""])


def validate_and_get_sequence_lengths(chunks, expected, digest):
    """Assert that each token is in exactly one chunk and no sequence has gaps, then return sorted sequence lengths."""
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.start):
        ids = expected[chunk.doc_id]
        assert (chunk.start, chunk.doc_tokens) == (
            doc_lengths[chunk.doc_id],
            len(ids),
        ) and chunk.length > 0
        assert chunk["ids" if digest is as_bytes else "ids_crc32"] == digest(
            ids[chunk.start :][: chunk.length]
        )
        doc_lengths[chunk.doc_id] += chunk.length
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sequence_lengths[chunk.sequence_id]
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in expected.items()}
    return sorted(sequence_lengths.values())


@pytest.mark.parametrize("max_padding", [0, 128])
def test_packs_each_token_exactly_once_across_merge_levels(spark, max_padding):
    rng = random.Random(8)
    texts = [
        None,
        "",
        generate_prose(rng, 2000),
        *[generate_prose(rng, rng.randint(1, 6)) for _ in range(300)],
    ]
    texts = dict(enumerate(texts)) | {None: "Ka."}
    options = {
        "end_id": 1,
        "sequence_tokens": 128,
        "open_windows": 8,
        "fan_in": 2,
        "max_padding": max_padding,
    }
    chunks = pack_sequences(
        documents(spark, texts.items()), jobs.PACKING_TOKENIZER, **options
    ).collect()
    expected = dict(
        zip(texts, get_reference_token_ids(jobs.PACKING_TOKENIZER, texts.values()))
    )
    lengths = validate_and_get_sequence_lengths(chunks, expected, as_bytes)
    if max_padding:
        assert len(chunks) == sum(
            math.ceil(len(ids) / 128) for ids in expected.values()
        )
        assert lengths[-1] == 128 and sum(lengths) > 0.95 * 128 * len(lengths)
    else:
        assert set(lengths[1:]) == {128}


def test_packing_handles_duplicate_rows_and_empty_input(spark):
    docs_df = documents(spark, [(1, "a")] * 2)
    chunks_df = pack_sequences(docs_df, jobs.PACKING_TOKENIZER, end_id=1)
    assert_same_rows(
        chunks_df.select("doc_id", "start", "length", "offset"),
        [(1, 0, 2, 0), (1, 0, 2, 2)],
    )
    assert (
        pack_sequences(docs_df.limit(0), jobs.PACKING_TOKENIZER, end_id=1).collect()
        == []
    )


def test_packing_job_leaves_little_padding(spark, sample_dir):
    texts = dict(fetch_sql_rows("SELECT doc_id, text FROM documents", sample_dir))
    expected = dict(
        zip(texts, get_reference_token_ids(jobs.PACKING_TOKENIZER, texts.values()))
    )
    lengths = validate_and_get_sequence_lengths(
        jobs.packed_pieces(spark, sample_dir).collect(), expected, checksum
    )
    assert lengths[-1] == 2048 and sum(lengths) > 0.995 * 2048 * len(lengths)


def test_token_files_round_trip_with_zero_copy_sequence_reads(spark, tmp_path):
    rng = random.Random(9)
    output_dir = str(tmp_path / "token files")
    rows = [
        (None, "Ka."),
        (-1, None),
        (0, ""),
        (1, "a"),
        (1, "a"),
        (1, "b"),
        (2, generate_prose(rng, 2000)),
        (3, '"'),
    ]
    rows += [(n, generate_prose(rng, rng.randint(1, 4))) for n in range(4, 100)]
    options = {"end_id": 1, "sequence_tokens": 32, "batch_sequences": 4, "shards": 3}
    manifest = write_token_files(
        documents(spark, rows[::-1]), output_dir, jobs.PACKING_TOKENIZER, **options
    )

    expected = get_reference_token_ids(
        jobs.PACKING_TOKENIZER, [text for _, text in rows]
    )
    starts = accumulate(map(len, expected), initial=0)
    expected_rows = [
        (row[0], start, len(ids), as_bytes(ids))
        for row, start, ids in zip(rows, starts, expected)
    ]
    assert_same_rows(read_token_files(spark, output_dir), expected_rows)

    token_ids = []
    for entry in manifest.orderBy("shard").collect():
        with TokenShard(f"{output_dir}/{entry.file}") as shard:
            allocated_before, sequences = pa.total_allocated_bytes(), list(shard)
            assert pa.total_allocated_bytes() <= allocated_before
            assert (entry.first_token, entry.n_sequences) == (
                len(token_ids),
                len(sequences),
            )
            assert all(
                len(ids) == len(mask) == 32 and not ids.flags.owndata
                for ids, mask in sequences
            )
            token_ids += [
                int(token) for ids, mask in sequences for token in ids[mask.to_pylist()]
            ]
    assert token_ids == [token for ids in expected for token in ids]
    with pytest.raises(FileExistsError):
        write_token_files(
            documents(spark, rows), output_dir, jobs.PACKING_TOKENIZER, **options
        )


def test_empty_input_writes_no_shards(spark, store):
    assert (
        write_token_files(
            documents(spark, []), store, jobs.FILE_TOKENIZER, end_id=1
        ).collect()
        == []
    )
    assert read_token_files(spark, store).collect() == []


def test_token_file_job_recovers_from_task_failure_during_write(
    spark, sample_dir, store, monkeypatch
):
    original_encode = tokens.Encoder.__call__

    def fail_on_first_attempt(encoder, column):
        encoder.calls = getattr(encoder, "calls", 0) + 1
        if TaskContext.get().attemptNumber() == 0 and encoder.calls == 9:
            raise OSError("executor lost")
        return original_encode(encoder, column)

    monkeypatch.setattr(tokens.Encoder, "__call__", fail_on_first_attempt)
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
            "spark.sql.shuffle.partitions": "1",
        },
    ):
        result_df = jobs.token_file_documents(spark, sample_dir, store=store)
    assert len(list(Path(store).glob("*.arrow"))) == 2
    texts = dict(
        fetch_sql_rows("SELECT doc_id, text FROM documents ORDER BY doc_id", sample_dir)
    )
    expected = get_reference_token_ids(jobs.FILE_TOKENIZER, texts.values())
    starts = accumulate(map(len, expected), initial=0)
    assert_same_rows(
        result_df, zip(texts, starts, map(len, expected), map(checksum, expected))
    )


def test_null_id_rows_are_distributed_across_shards_in_order(spark, store):
    texts = [f"{number} ka" for number in range(400)]
    docs_df = documents(spark, [(None, text) for text in texts])
    manifest = write_token_files(
        docs_df, store, jobs.FILE_TOKENIZER, end_id=1, shards=4
    )
    assert max(shard.n_documents for shard in manifest.collect()) < 200
    actual = [
        bytes(row.ids)
        for row in read_token_files(spark, store).orderBy("start").collect()
    ]
    assert actual == [
        as_bytes(ids)
        for ids in get_reference_token_ids(jobs.FILE_TOKENIZER, sorted(texts))
    ]
