"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import struct
import zlib
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from headrace.llm.tokens import resolve_tokenizer_path
from tests.support import create_df

DOC_SCHEMA = "doc_id bigint, text string"
SYLLABLES = {
    "north": ["ka", "ku", "rak", "tok", "ki", "sk", "kr"],
    "south": ["la", "lé", "mio", "ñe", "lu", "ao", "ma"],
    "east": ["да", "но", "ми", "ст", "ва", "ре", "ль"],
}
# Force large-table join strategies on small data: disable broadcast joins and lower the hot-key threshold.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.headrace.hotKeyRows": "50",
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = """doc node row result _result __result spans score count id digest label copies vector kept n_words
    n_removed n_shingles component_id leaks contaminated lang_pred segments offending blocks start length ids open
    shard size""".split()


def words(rng: random.Random, count: int, language: str = "north") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(
    rng: random.Random, n_sentences: int, language: str = "north"
) -> str:
    return " ".join(
        " ".join(words(rng, rng.randint(4, 12), language)).capitalize() + "."
        for _ in range(n_sentences)
    )


def apply_random_edits(
    rng: random.Random, original: Sequence[str], n_edits: int
) -> list[str]:
    edited = list(original)
    for _ in range(n_edits):
        index = rng.randrange(len(edited))
        edited[index : index + rng.randint(0, 1)] = words(rng, rng.randint(0, 2))
    return edited


def documents(
    spark: SparkSession, rows: Iterable[tuple], schema: str = DOC_SCHEMA
) -> DataFrame:
    """Create a DataFrame from ``rows``, adding columns whose names collide with those the operators use."""
    df = create_df(spark, rows, schema)
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def find_connected_components(
    ids: Iterable[int], edges: Sequence[tuple[int, int]]
) -> dict[int, tuple[int, int]]:
    """Map each node ID to its degree and component ID (the smallest reachable node ID)."""
    neighbors = {node: [] for node in ids}
    components = {}
    for src, dst in edges:
        neighbors[src].append(dst)
        neighbors[dst].append(src)
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = len(neighbors[node]), root
                stack += neighbors[node]
    return components


def get_reference_token_ids(
    tokenizer_name: str, texts: Iterable[str | None], eos_id: int = 1
) -> list[list[int]]:
    """Tokenize each text without chunking and append the EOS token ID."""
    tokenizer = Tokenizer.from_file(str(resolve_tokenizer_path(tokenizer_name)))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]


def as_bytes(ids: Sequence[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def checksum(ids: Sequence[int]) -> int:
    return zlib.crc32(as_bytes(ids))
