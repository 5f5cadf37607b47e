"""Byte-pair encoding by a table of distinct words, and decoding by a table of pieces.

Spark splits each text into the words within which a byte-level tokenizer merges. Each
batch of rows makes a table of its distinct words, encodes each of them once, and joins
the ids back by the words' positions. Token ids are kept as little-endian unsigned
32-bit numbers, the form in which training files hold them.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailyard.llm.text_arrays import with_columns

#: White space in Unicode; Java's \s has only that of ASCII.
_SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"


def read_tokenizer(path: str) -> str:
    """The content of a byte-level tokenizer's JSON file, for the functions here."""
    with open(path, encoding="utf-8") as f:
        return f.read()


def _parsed(tokenizer: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """The vocabulary by bytes, and the special tokens' ids by their strings."""
    spec = json.loads(tokenizer)
    special = {t["content"]: t["id"] for t in spec["added_tokens"]}
    plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"]) for t in spec["added_tokens"])
    if spec["pre_tokenizer"]["type"] != "ByteLevel" or spec["pre_tokenizer"]["add_prefix_space"] or spec["normalizer"] or not plain:
        raise ValueError("only byte-level tokenizers without normalisation have a word table")
    if any(s[0].isalnum() or s[0].isspace() for s in special):
        raise ValueError("special tokens must begin with a mark")
    # Bytes that print stand for themselves; the others follow from code point 256 on.
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    vocabulary = spec["model"]["vocab"]
    merged = [vocabulary["".join(m if isinstance(m, list) else m.split(" "))] for m in spec["model"]["merges"]]
    if merged != sorted(merged):
        raise ValueError("merges must stand in the order of their ids")
    return {bytes(byte_of[c] for c in token): i for token, i in vocabulary.items() if token not in special}, special


@lru_cache(maxsize=2)
def _word_encoder(tokenizer: str) -> Callable[[str], bytes]:
    ranks, special = _parsed(tokenizer)
    encoding = tiktoken.Encoding("words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={})
    known = {s: np.array([i], "<u4").tobytes() for s, i in special.items()}
    return lambda word: known.get(word) or np.array(encoding.encode_ordinary(word), "<u4").tobytes()


@lru_cache(maxsize=2)
def _pieces(tokenizer: str) -> pa.Array:
    ranks, special = _parsed(tokenizer)
    by_id = {i: b for b, i in ranks.items()} | {i: s.encode() for s, i in special.items()}
    return pa.array([by_id.get(i, b"") for i in range(max(by_id) + 1)], pa.large_binary())


def split_words(text: Column, tokenizer: str) -> Column:
    """The words of a text, special tokens included; nothing between them is lost. Null texts have none."""
    special = "|".join(re.escape(s) for s in sorted(_parsed(tokenizer)[1], key=len, reverse=True)) or r"(?!)"
    # Java repeats a group by recursion, unless it may give nothing back: hence the two signs after the one that has a look-ahead.
    pattern = (
        rf"(?:{special})|'s|'t|'re|'ve|'m|'ll|'d| ?\p{{L}}+| ?\p{{N}}+| ?(?:(?!{special})[^{_SPACE}\p{{L}}\p{{N}}])++"
        rf"|[{_SPACE}]+(?=[{_SPACE}]|{special}|\z)|[{_SPACE}]+"
    )
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), F.lit(0))


def ids_by_row(words: pa.ListArray, tokenizer: str) -> pa.Array:
    """The token ids of each row's words."""
    table = words.flatten().dictionary_encode()
    encode = _word_encoder(tokenizer)
    encoded = pa.array([encode(w) for w in table.dictionary.to_pylist()], pa.large_binary())
    ids = encoded.take(table.indices)
    return _joined(ids, words.offsets.to_numpy() - words.offsets[0].as_py())


def _joined(parts: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Each row's parts end to end; row k has those from ``offsets[k]`` up to ``offsets[k + 1]``."""
    if not len(parts):
        return pa.array([b""] * (len(offsets) - 1), pa.large_binary())
    _, ends, data = parts.buffers()
    ends = np.frombuffer(ends, np.int64)[parts.offset : parts.offset + len(parts) + 1]
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(ends[offsets]), data])


def encode_texts(texts: DataFrame, tokenizer: str, column: str = "text") -> DataFrame:
    """``texts`` with ``ids`` in place of ``column``: the token ids of each whole text.

    Special tokens' strings become those tokens, and none are added. Null and empty texts
    have no ids. Every row gives one row.
    """
    keep = [c for c in texts.columns if c not in (column, "ids")]
    schema = StructType([*(texts.schema[c] for c in keep), *StructType.fromDDL("ids binary").fields])
    arrow = to_arrow_schema(schema)
    shared = texts.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            yield with_columns(rows, keep, arrow, ids=ids_by_row(rows.column(rows.num_columns - 1), shared.value))

    return texts.select(*keep, split_words(F.col(column), tokenizer).alias("words in order")).mapInArrow(encode, schema)


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with ``decoded``, the text of its ``ids``, special tokens included. Null ids give an empty text."""
    keep = [c for c in encoded.columns if c != "decoded"]
    schema = StructType([*(encoded.schema[c] for c in keep), *StructType.fromDDL("decoded string").fields])
    arrow = to_arrow_schema(schema)
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            ids = pc.fill_null(rows.column("ids"), b"").cast(pa.large_binary())
            _, ends, data = ids.buffers()
            ends = np.frombuffer(ends, np.int64)[ids.offset : ids.offset + len(ids) + 1]
            flat = np.frombuffer(data, np.uint8)[ends[0] : ends[-1]].view("<u4") if ends[-1] > ends[0] else np.zeros(0, np.uint32)
            texts = _joined(_pieces(shared.value).take(pa.array(flat)), (ends - ends[0]) // 4)
            try:
                decoded = texts.cast(pa.large_string())
            except pa.ArrowInvalid:  # ids that end inside a character
                decoded = pa.array([t.decode(errors="replace") for t in texts.to_pylist()], pa.large_string())
            yield with_columns(rows, keep, arrow, decoded=decoded)

    return encoded.mapInArrow(decode, schema)
