"""Removal of passages that documents repeat from earlier ones, by suffix sorting.

A passage of ``LENGTH`` bytes is a window. Windows that are equal have the same smallest
hash among their short substrings, so that hash names the group to which a window goes,
and neighbouring windows mostly go together, as one slice of text. Each group sorts its
suffixes; equal ones then stand together, and all but those of the smallest doc_id are
marked. A slice that one task sees twice is settled there, so a passage that many
documents share reaches its group once for each task and not once for each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from mailyard.llm.suffix_sort import deep_shallow_sort
from mailyard.llm.text_arrays import covered, mixed, span_hashes, text_blocks, with_columns

LENGTH, GRAM = 50, 12
TASK_BYTES, GROUP_BYTES = 16 << 20, 4 << 20
_SLICES = "part bigint, runs binary, text binary"
_RUN = np.dtype([("doc", np.int64), ("at", np.int64), ("windows", np.int64)])


def _eight(text: np.ndarray) -> np.ndarray:
    """The eight bytes from each place as one number."""
    return np.ndarray((len(text) - 7,), "<u8", text, strides=(1,)).astype(np.uint64)


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """The hash of the ``GRAM`` bytes from each place, worked out in pieces that fit a processor's cache."""
    out = np.empty(len(text) - GRAM + 1, np.uint32)
    for a in range(0, len(out), 1 << 14):
        words = _eight(text[a : a + (1 << 14) + GRAM - 1])
        h = words[: 8 - GRAM] * np.uint64(0x9E3779B97F4A7C15) + (words[GRAM - 8 :] ^ np.uint64(0x5851F42D4C957F2D)) * np.uint64(0xC2B2AE3D27D4EB4F)
        out[a : a + len(h)] = ((h ^ (h >> np.uint64(29))) * np.uint64(0x165667B19E3779F9)) >> np.uint64(32)
    return out


def _smallest_hashes(text: np.ndarray) -> np.ndarray:
    """For each window of ``LENGTH`` bytes, the smallest hash of its ``GRAM``-byte substrings."""
    least = _gram_hashes(text)
    reach, wanted = 1, LENGTH - GRAM + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    return least


def _runs(ids: np.ndarray, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with the same smallest hash: where each starts in ``data``, the hashes, and whose they are."""
    least = _smallest_hashes(data)
    inside = np.ones(len(least), bool)
    for a, b in zip(np.maximum(offsets[1:] - LENGTH + 1, offsets[:-1]).tolist(), offsets[1:].tolist(), strict=True):
        inside[a:b] = False
    new = np.concatenate([[True], (least[1:] != least[:-1]) | (inside[1:] != inside[:-1])])
    new[offsets[:-1][offsets[:-1] < len(new)]] = True
    begins = np.flatnonzero(new)
    windows = np.diff(np.append(begins, len(least)))
    kept = inside[begins]
    begins, windows = begins[kept], windows[kept]
    row = np.searchsorted(offsets, begins, "right") - 1
    runs = np.empty(len(begins), _RUN)
    runs["doc"], runs["at"], runs["windows"] = ids[row], begins - offsets[row], windows
    return begins, least[begins], runs


def _packed(runs: np.ndarray, squeeze: zstandard.ZstdCompressor) -> bytes:
    """Runs as differences by column, which compress well."""
    columns = np.stack([np.diff(runs[name], prepend=0) for name in ("doc", "at")] + [runs["windows"]])
    return squeeze.compress(np.ascontiguousarray(columns.view(np.uint8).reshape(3, -1, 8).transpose(0, 2, 1)).tobytes())


def _unpacked(packed: bytes) -> np.ndarray:
    flat = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(3, 8, -1)
    columns = np.ascontiguousarray(flat.transpose(0, 2, 1)).reshape(3, -1).view(np.int64)
    runs = np.empty(columns.shape[1], _RUN)
    runs["doc"], runs["at"], runs["windows"] = np.cumsum(columns[0]), np.cumsum(columns[1]), columns[2]
    return runs


def _deal(parts: int):
    schema = to_arrow_schema(StructType.fromDDL(_SLICES))

    def emit(held: list) -> Iterator[pa.RecordBatch]:
        texts, begins, least, runs, hashes = zip(*held, strict=True)
        shift = np.cumsum([0, *map(len, texts)])
        text = np.concatenate(texts)
        begins = np.concatenate([b + s for b, s in zip(begins, shift, strict=False)])
        least, runs, hashes = map(np.concatenate, (least, runs, hashes))
        # Of equal slices only the one of the smallest doc_id goes on.
        order = np.lexsort((runs["at"], runs["doc"], hashes))
        same = np.concatenate([[False], hashes[order][1:] == hashes[order][:-1]])
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
        settled = np.zeros(len(runs), bool)
        settled[order] = runs["doc"][order] > runs["doc"][order[first]]
        squeeze = zstandard.ZstdCompressor(level=3)
        rows = []
        if settled.any():
            rows.append((-1 - int(hashes[0] % np.uint64(1 << 20)), _packed(runs[settled], squeeze), None))
        left = np.flatnonzero(~settled)
        part = (mixed(least[left].astype(np.uint64)) % np.uint64(parts)).astype(np.int64)
        left = left[np.argsort(part, kind="stable")]
        cuts = np.searchsorted(np.sort(part), np.arange(parts + 1)).tolist()
        flat = text.tobytes()
        for p in range(parts):
            own = left[cuts[p] : cuts[p + 1]]
            if len(own):
                a = begins[own]
                slices = b"".join([flat[x:y] for x, y in zip(a.tolist(), (a + runs["windows"][own] + LENGTH - 1).tolist(), strict=True)])
                rows.append((p, _packed(runs[own], squeeze), squeeze.compress(slices)))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for rows, data, offsets in text_blocks(batches):
            if len(data) < LENGTH:
                continue
            begins, least, runs = _runs(rows.column("doc_id").to_numpy(), data, offsets)
            if len(runs):
                held.append((data, begins, least, runs, span_hashes(data, begins, begins + runs["windows"] + LENGTH - 1)))
                size += len(data)
            if size >= TASK_BYTES:
                yield from emit(held)
                held, size = [], 0
        if held:
            yield from emit(held)

    return deal


def _shared_runs(text: np.ndarray, begins: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """The runs whose smallest hash a run of another document has too; no window of the others has an equal elsewhere."""
    edges = np.stack([begins, begins + LENGTH - GRAM + 1], axis=1).ravel()
    least = np.minimum.reduceat(_gram_hashes(text), edges)[::2]
    order = np.argsort(least)
    heads = np.flatnonzero(np.concatenate([[True], np.diff(least[order]) != 0]))
    docs = docs[order]
    many = np.minimum.reduceat(docs, heads) != np.maximum.reduceat(docs, heads)
    return np.sort(order[np.repeat(many, np.diff(np.append(heads, len(order))))])


def _with_partner(text: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The windows that agree with another one in a hash of some of their bytes; the rest can't have an equal."""
    bits = np.uint64(max(1, int(len(at)).bit_length()))
    key = np.empty(len(at), np.uint64)
    for a in range(0, len(at), 1 << 18):
        some = at[a : a + (1 << 18)]
        words = _eight(text[some[0] : some[-1] + LENGTH])
        some = some - some[0]
        key[a : a + len(some)] = mixed((words[some] * np.uint64(0x9E3779B97F4A7C15) + words[some + 21]) * np.uint64(0xC2B2AE3D27D4EB4F) + words[some + LENGTH - 8])
    key = np.sort((key >> bits << bits) | np.arange(len(at), dtype=np.uint64))
    same = (key[1:] >> bits) == (key[:-1] >> bits)
    return np.sort((key & ((np.uint64(1) << bits) - np.uint64(1)))[np.append(same, False) | np.insert(same, 0, False)]).astype(np.int64)


def _spans(doc: np.ndarray, at: np.ndarray, windows: np.ndarray) -> pa.Table:
    return pa.table({"doc_id": doc, "span": (at << 32) | (at + windows + LENGTH - 1)})


def _mark(group: pa.Table) -> pa.Table:
    """The spans of one group's windows that a smaller doc_id has too."""
    runs = [_unpacked(x) for x in group["runs"].to_pylist()]
    every = np.concatenate(runs)
    if group["text"].null_count:
        return _spans(every["doc"], every["at"], every["windows"])
    text = np.frombuffer(b"".join(zstandard.ZstdDecompressor().decompress(x) for x in group["text"].to_pylist()) + bytes(LENGTH + 8), np.uint8)
    lengths = every["windows"] + LENGTH - 1
    begins = np.cumsum(lengths) - lengths
    shared = _shared_runs(text, begins, every["doc"])
    if not len(shared):
        return _spans(*(np.zeros(0, np.int64),) * 3)
    every, begins = every[shared], begins[shared]
    windows = every["windows"]
    first = np.cumsum(windows) - windows
    number = np.repeat(np.arange(len(every), dtype=np.int32), windows)
    at = np.arange(len(number)) + (begins - first)[number]
    likely = _with_partner(text, at)
    if not len(likely):
        return _spans(*(np.zeros(0, np.int64),) * 3)
    order, fresh = deep_shallow_sort(text, at[likely], LENGTH)
    likely = likely[order]
    docs = every["doc"][number[likely]]
    heads = np.flatnonzero(fresh)
    smallest = np.repeat(np.minimum.reduceat(docs, heads), np.diff(np.append(heads, len(docs))))
    found = np.sort(likely[docs > smallest])
    new = np.concatenate([[True], (np.diff(found) != 1) | (np.diff(number[found]) != 0)]) if len(found) else np.zeros(0, bool)
    heads = np.flatnonzero(new)
    run = number[found[heads]]
    return _spans(every["doc"][run], every["at"][run] + found[heads] - first[run], np.diff(np.append(heads, len(found))))


def repeated_spans(documents: DataFrame) -> DataFrame:
    """doc_id and span, for text that also stands in a document with a smaller doc_id.

    A span holds its first byte in the upper 32 bits and the byte after its last in the
    lower ones. Spans overlap. Texts of over 2 GB can't occur in a Spark row.
    """
    texts = documents.select("doc_id", "text").where("doc_id is not null")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    slices = texts.mapInArrow(_deal(1 + size // GROUP_BYTES), _SLICES)
    return slices.groupBy("part").applyInArrow(_mark, "doc_id bigint, span bigint")


def _squeeze(schema: StructType, keep: list[str]):
    arrow = to_arrow_schema(schema)

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=3)
        for rows, data, offsets in text_blocks(batches):
            flat = data.tobytes()
            yield with_columns(rows, keep, arrow, **{"packed text": [packer.compress(flat[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]})

    return squeeze


def _whole_characters(gone: np.ndarray, text: np.ndarray) -> np.ndarray:
    """``gone`` with all bytes of each character that has lost one."""
    begins = (text & 0xC0) != 0x80
    begins[0] = True
    return np.logical_or.reduceat(gone, np.flatnonzero(begins))[np.cumsum(begins) - 1]


def _cut(schema: StructType, keep: list[str], whole_characters: bool):
    arrow = to_arrow_schema(schema)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = zstandard.ZstdDecompressor()
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = batch.slice(at, 256)
                sizes, removed, spans, kept = [], [], [], []
                for packed, found in zip(rows.column("packed text").to_pylist(), rows.column("repeated spans"), strict=True):
                    text = unpacker.decompress(packed)
                    sizes.append(len(text))
                    if found.values is None or not len(found.values):
                        removed.append(0), spans.append(0), kept.append(text)
                        continue
                    both = found.values.to_numpy()
                    gone = covered(both >> 32, both & 0xFFFFFFFF, len(text))
                    if whole_characters:
                        gone = _whole_characters(gone, np.frombuffer(text, np.uint8))
                    removed.append(int(gone.sum()))
                    spans.append(int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1])))
                    kept.append(np.frombuffer(text, np.uint8)[~gone].tobytes())
                yield with_columns(rows, keep, arrow, n_bytes=sizes, n_removed=removed, n_spans=spans, kept_text=kept)

    return cut


def without_repeats(documents: DataFrame, whole_characters: bool = False) -> DataFrame:
    """The documents' other columns, then n_bytes, n_removed, n_spans and kept_text (binary).

    Every byte goes that lies in a string of ``LENGTH`` bytes which also starts in a document
    with a smaller doc_id; what was cut elsewhere doesn't matter. ``kept_text`` is the rest,
    which may begin or end inside a character unless ``whole_characters`` is set: then
    characters that lose a byte go as a whole. Null texts are empty. A row without doc_id
    has no place in the order and stays whole. Rows with the same doc_id count as one
    document: none is cut for another's sake, and what is cut from one is cut from all.
    """
    keep = [c for c in documents.columns if c not in ("text", "n_bytes", "n_removed", "n_spans", "kept_text")]
    own = [documents.schema[c] for c in keep]
    packed = StructType([*own, *StructType.fromDDL("`packed text` binary").fields])
    done = StructType([*own, *StructType.fromDDL("n_bytes bigint, n_removed bigint, n_spans bigint, kept_text binary").fields])
    spans = repeated_spans(documents).groupBy(F.col("doc_id").alias("repeats in")).agg(F.collect_list("span").alias("repeated spans"))
    texts = documents.select(*keep, "text").mapInArrow(_squeeze(packed, keep), packed)
    return texts.join(spans, F.col("doc_id") == F.col("repeats in"), "left").drop("repeats in").mapInArrow(_cut(done, keep, whole_characters), done)
