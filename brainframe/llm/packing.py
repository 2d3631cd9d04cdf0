"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenised once, each followed by a separator token, and only documents
longer than a sequence are cut. The pieces are packed by hierarchical best fit: they are
dealt into groups of bounded size, each group is packed on its own (longest piece first,
into the fullest sequence with room), and sequences that end up nearly full are final.
The others are dealt into new groups and packed as whole items, round after round, until
one group holds them all or a round no longer saves anything.
"""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from brainframe.session import written_copy
from brainframe.sources.tables import table_path

CAPACITY = 2048
SEPARATOR = 0
GROUP_ROWS = 4096
NEARLY_FULL = 0.98
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PIECES = "piece int, start long, length long, ids_crc32 long"


@cache
def byte_encoding(path: str) -> tiktoken.Encoding:
    """The byte-level BPE vocabulary of a ``tokenizers`` JSON file.

    tiktoken gives the same ids as the file's own library in a fifth of the time.
    """
    with open(path, encoding="utf-8") as file:
        content = json.load(file)
    vocabulary = content["model"]["vocab"]
    special = {token["content"]: token["id"] for token in content["added_tokens"]}
    # Printable bytes stand for themselves in the file, the others for code points from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    octet = {chr(b): b for b in printable}
    octet |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    ranks = {bytes(octet[c] for c in token): i for token, i in vocabulary.items() if token not in special}
    return tiktoken.Encoding("byte_bpe", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)


def token_ids(text: str, encoding: tiktoken.Encoding, path: str) -> list[int]:
    """Ids of a whole text by the tokenizer in ``path``, whose ``byte_encoding`` is given.

    tiktoken cannot split a text with very much white space in a row; the file's own library can.
    """
    try:
        return encoding.encode(text, allowed_special="all")
    except ValueError:
        return _file_tokenizer(path).encode(text, add_special_tokens=False).ids


_file_tokenizer = cache(Tokenizer.from_file)


def token_pieces(documents: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text",
                 capacity: int = CAPACITY) -> DataFrame:
    """``(id, piece, start, length, ids_crc32)``: each document's token ids cut to ``capacity``.

    A document is its tokens and a separator. Pieces are counted from 0; all but the first
    hold ``capacity`` tokens. Null and empty texts are a separator alone.
    """
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = byte_encoding(tokenizer)
        for batch in batches:
            which, out = [], []
            for row, text in enumerate(batch.column("text")):
                ids = np.array([*token_ids(text.as_py() or "", encoding, tokenizer), SEPARATOR], dtype="<u4")
                ends = range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)
                start = 0
                for piece, end in enumerate(ends):
                    which.append(row)
                    out.append((piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
                    start = end
            number, start, length, crc = zip(*out, strict=True) if out else ((), (), (), ())
            yield pa.record_batch({
                "id": batch.column("id").take(pa.array(which, pa.int64())), "piece": pa.array(number, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()),
                "ids_crc32": pa.array(crc, pa.int64())})

    return rows.mapInArrow(pieces, f"id {id_type}, {PIECES}")


def best_fit(lengths: np.ndarray, capacity: int = CAPACITY) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pack items longest first, each into the fullest bin with room.

    Returns the bin and the offset of each item, and the fill of each bin.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    fill: list[int] = []
    by_room: dict[int, list[int]] = {}
    rooms = 0  # bit r is set if some bin has room for exactly r more
    for item in np.argsort(-lengths, kind="stable"):
        length = int(lengths[item])
        if fitting := rooms >> length:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms &= ~(1 << room)
        else:
            room, chosen = capacity, len(fill)
            fill.append(0)
        bins[item], offsets[item] = chosen, capacity - room
        fill[chosen] += length
        if left := room - length:
            by_room.setdefault(left, []).append(chosen)
            rooms |= 1 << left
    return bins, offsets, np.array(fill, np.int64)


def pack(items: DataFrame, capacity: int = CAPACITY, group_rows: int = GROUP_ROWS,
         nearly_full: float = NEARLY_FULL) -> DataFrame:
    """``items`` with ``sequence_id`` and ``offset``, packed by their ``length`` column.

    ``length`` lies between 1 and ``capacity``. Offsets in a sequence follow on from 0
    without gaps; sequence ids are unique and otherwise arbitrary.
    """
    packed = written_copy(_round(items, items.count(), 0, capacity, group_rows))
    merged = None
    bins = _underfull(packed, capacity * nearly_full)
    count, turn = bins.count(), 0
    while count > 1:
        turn += 1
        moved = written_copy(_round(bins.withColumnRenamed("bin", "old"), count, turn, capacity, group_rows)
                             .select("old", "bin", F.col("offset").alias("shift"), "fill"))
        left = moved.select("bin").distinct().count()
        if merged is None:
            merged = moved.select("old", "bin", "shift")
        else:
            later = moved.select(F.col("old").alias("bin"), F.col("bin").alias("_bin"), F.col("shift").alias("_shift"))
            merged = written_copy(merged.join(later, "bin", "left").select(
                "old", F.coalesce("_bin", "bin").alias("bin"),
                (F.col("shift") + F.coalesce("_shift", F.lit(0))).alias("shift")))
        if left == count or count <= group_rows:
            break
        bins = _underfull(moved, capacity * nearly_full)
        count = bins.count()
    if merged is None:
        return packed.withColumnRenamed("bin", "sequence_id").drop("fill")
    merged = merged.select(F.col("old").alias("bin"), F.col("bin").alias("_merged"), F.col("shift").alias("_shift"))
    return packed.join(merged, "bin", "left").select(
        *items.columns, F.coalesce("_merged", "bin").alias("sequence_id"),
        (F.col("offset") + F.coalesce("_shift", F.lit(0))).alias("offset"))


def _underfull(packed: DataFrame, least: float) -> DataFrame:
    """One row per bin that is not nearly full, with its fill as the length to pack."""
    return written_copy(packed.where(F.col("fill") < least).select("bin", F.col("fill").alias("length")).distinct())


def _round(items: DataFrame, count: int, turn: int, capacity: int, group_rows: int) -> DataFrame:
    """Best fit inside groups; adds ``bin``, ``offset`` and the bin's ``fill``."""
    groups = max(1, -(-count // group_rows))
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in items.schema)

    def one(group: pd.DataFrame) -> pd.DataFrame:
        bins, offsets, fill = best_fit(group["length"].to_numpy(), capacity)
        # Ids hold the round, the group and the bin within the group.
        first = (turn << 56) + (int(group["_group"].iloc[0]) << 24)
        return group.drop(columns="_group").assign(bin=first + bins, offset=offsets, fill=fill[bins])

    # Numbering the stored rows deals them out evenly, whatever values repeat.
    dealt = items.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(one, f"{schema}, bin long, offset long, fill long")


def pack_documents(spark: SparkSession, tables_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every document piece in training sequences of 2048 tokens.

    ``tokenizer`` is a ``tokenizers`` JSON file with a byte-level BPE vocabulary; by default
    ``byte_bpe_50k.json`` in the folder that the environment variable TOKENIZER_DIR names.
    """
    documents = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_table(documents, tokenizer).withColumnRenamed("id", "doc_id")


def pack_table(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """``pack_documents`` for the rows of a table, with the document's id as ``id``."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = written_copy(token_pieces(documents, tokenizer))
    return pack(pieces).select("id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
