"""Packing by power-of-two decomposition: sequences that never cross documents.

A document's tokens are cut into pieces whose lengths are powers of two: as
many of the full length as fit, then one for each bit of the rest.  Every piece
is a training sequence of its own.  Batches take sequences of one length, so
nothing is padded and no sequence mixes documents.

Results for odd input: null and empty texts give the end token alone.  Equal
rows are packed separately, and rows with null ids stay.
"""

from __future__ import annotations

import functools
import json
import os
from array import array

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm.batches import TEXT_ROWS, exchange_rows, slices

SEQUENCE_TOKENS = 2048
END_TOKEN = 1
TOKENIZER_FILE = "byte_bpe_50k.json"

# How the tokenizer cuts text into the stretches that it encodes one by one.
_STRETCHES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_pair_encoding(definition: str) -> tiktoken.Encoding:
    """A fast encoder with the ids of a byte-level tokenizer's JSON definition.

    A text is cut at the definition's added tokens first, which have ids of
    their own.  Ids must follow the order of the merges, as they do in files of
    this kind.  A definition that cuts texts in another way is an error.
    """
    rules = json.loads(definition)
    model, cut = rules["model"], rules.get("pre_tokenizer") or {}
    added = rules.get("added_tokens") or []
    if (rules.get("normalizer") or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space") or not cut.get("use_regex", True)
            or any(t.get(x) for t in added for x in ("single_word", "lstrip", "rstrip"))):
        raise ValueError("the tokenizer does not cut texts the way this encoder does")
    special = {t["content"]: t["id"] for t in added}
    # Files write a byte as a printable character: itself, or the next one from U+0100 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    ranks = {bytes(byte[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    merged = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the tokenizer's ids do not follow the order of its merges")
    return tiktoken.Encoding("documents", pat_str=_STRETCHES, mergeable_ranks=ranks, special_tokens=special)


@functools.lru_cache(maxsize=1)
def _encoding(definition: str) -> tiktoken.Encoding:
    return byte_pair_encoding(definition)


def token_bytes(encoding: tiktoken.Encoding, text: str) -> bytes:
    """The text's token ids as unsigned 32-bit numbers."""
    return array("I", encoding.encode(text, allowed_special="all")).tobytes()


def piece_lengths(tokens: int, longest: int = SEQUENCE_TOKENS) -> list[int]:
    """The powers of two that sum up to ``tokens``, none above ``longest``, in falling order."""
    rest = tokens % longest
    return [longest] * (tokens // longest) + [1 << b for b in range(rest.bit_length() - 1, -1, -1) if rest >> b & 1]


def packed(documents: DataFrame, tokenizer_path: str, *, longest: int = SEQUENCE_TOKENS,
           end_token: int = END_TOKEN) -> DataFrame:
    """One row for each piece: doc_id, start, length, ids, doc_tokens, sequence_id, offset.

    ``ids`` has the token ids as little-endian unsigned 32-bit numbers.
    ``longest`` is a power of two.  The tokenizer's definition is read once and
    sent to the tasks, so executors need no file.
    """
    exchange_rows(documents.sparkSession, TEXT_ROWS)
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_token], dtype="<u4").tobytes()

    @F.pandas_udf("array<binary>")
    def pieces(texts: pd.Series) -> pd.Series:
        encoding = _encoding(definition.value)
        out = []
        for _, part in slices(texts):
            for text in part:
                ids = token_bytes(encoding, text) + end
                cuts = np.cumsum([0, *piece_lengths(len(ids) // 4, longest)]) * 4
                out.append([ids[a:b] for a, b in zip(cuts, cuts[1:])])
        return pd.Series(out, dtype=object)

    tokens = F.length("ids").cast("long") / 4
    split = documents.select("doc_id", pieces("text").alias("pieces")).select(
        "doc_id", (F.aggregate("pieces", F.lit(0).cast("long"), lambda n, p: n + F.length(p)) / 4).cast("long")
        .alias("doc_tokens"), F.posexplode_outer("pieces").alias("place", "ids"))
    # The outer form spares a filter on the number of pieces, for which Spark would encode every text twice.
    # Lengths fall from piece to piece, so those before a piece follow from the total.
    full = F.lit(longest)
    rest = F.col("doc_tokens") % full
    start = F.when(F.col("place") <= F.floor(F.col("doc_tokens") / full), F.col("place") * full).otherwise(
        F.col("doc_tokens") - rest + rest - rest % (tokens * 2).cast("long"))
    return split.select("doc_id", start.cast("long").alias("start"), tokens.cast("long").alias("length"), "ids",
                        "doc_tokens", F.monotonically_increasing_id().alias("sequence_id"),
                        F.lit(0).cast("long").alias("offset"))


def write_by_length(pieces: DataFrame, path: str) -> None:
    """Write sequences into one folder for each length, from which batches of equal length are read."""
    pieces.write.partitionBy("length").parquet(path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document cut into sequences, with a checksum of each one's token ids."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return packed(documents, default_tokenizer()).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
