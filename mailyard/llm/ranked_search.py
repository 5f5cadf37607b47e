"""The best documents for each query, found by bit-sliced Bloom signatures.

Each document's terms go into a Bloom filter, once for "occurs", once for "at least twice",
"at least four times" and so on. Documents with similarly many terms form a group, which
keeps its filters as slices: one bitmap over the documents for each bit of the filter. The
slices of a query's terms, put together, say which documents may hold a term and how often,
never too seldom. Summed by weight they bound each document's score from above.

A first pass takes the documents with the highest bounds and scores them exactly. What the
last of them reaches is a score that the result can't fall below, so a second pass leaves
out all documents with lower bounds and scores every other one exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mailyard.llm.decontaminate import WORD
from mailyard.llm.storage import stored
from mailyard.llm.text_arrays import LOWER, Block, mixed, span_hashes, text_blocks, word_spans

#: Frequencies told apart: 1, 2 to 3, 4 to 7 and so on; the last level is open.
LEVELS = 6
BITS_A_KEY, PROBES = 10, 4
HELD_BYTES, GROUP_DOCUMENTS, QUERY_TERMS = 16 << 20, 4096, 1 << 20
_INDEX = "term bigint, holders bigint, documents bigint, words bigint, width int, ids binary, sizes binary, slices binary"
_PAIRS = "query bigint, doc_id bigint, score bigint"


def document_terms(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each row's number of words, then row, hash and frequency of each distinct term in it, sorted by row and hash."""
    data = LOWER[block.data]
    starts, ends, first = word_spans(data, block.offsets, WORD)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    terms = span_hashes(data, starts, ends)
    terms = terms[np.lexsort((terms, row))]
    heads = np.flatnonzero(np.concatenate([[True], (terms[1:] != terms[:-1]) | (row[1:] != row[:-1])])[: len(terms)])
    return np.diff(first), row[heads], terms[heads], np.diff(np.append(heads, len(terms)))


def _positions(terms: np.ndarray, level: int | np.ndarray, width: int) -> np.ndarray:
    """The ``PROBES`` slices, of ``width``, that stand for each term at a level of frequency."""
    keys = mixed(terms + np.uint64(0x9E3779B97F4A7C15) * (np.uint64(1) + np.asarray(level, np.uint64)))
    step = (keys >> np.uint64(32)) | np.uint64(1)
    return (((keys & np.uint64(0xFFFFFFFF))[:, None] + step[:, None] * np.arange(PROBES, dtype=np.uint64)) % np.uint64(width)).astype(np.int64)


def _level(frequency: np.ndarray) -> np.ndarray:
    """How many levels a frequency reaches."""
    return np.minimum(np.frexp(frequency)[1], LEVELS)


def _as_rows(n: int, **columns) -> pa.RecordBatch:
    schema = {"term": pa.int64(), "holders": pa.int64(), "documents": pa.int64(), "words": pa.int64(), "width": pa.int32(), "ids": pa.binary(), "sizes": pa.binary(), "slices": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array(columns[k], t) if k in columns else pa.nulls(n, t) for k, t in schema.items()], names=list(schema))


def _signed(held: list) -> Iterator[pa.RecordBatch]:
    """Index rows of some documents: how many hold each term, how many words there are, and the slices of each group."""
    ids, known, sizes, row, terms, frequency = (np.concatenate(x) for x in zip(*held, strict=True))
    kinds, holders = np.unique(terms, return_counts=True)
    yield _as_rows(len(kinds), term=kinds.view(np.int64), holders=holders)
    yield _as_rows(1, documents=[np.count_nonzero(sizes)], words=[sizes.sum()])

    keys = np.bincount(row, _level(frequency), len(ids)).astype(np.int64)
    usable = np.flatnonzero(known & (keys > 0))
    usable = usable[np.argsort(keys[usable], kind="stable")]
    begins = np.searchsorted(row, np.arange(len(ids) + 1))
    shape = np.floor(2 * np.log2(keys[usable])).astype(np.int64)
    edges = np.concatenate([[0], np.flatnonzero(np.diff(shape)) + 1, [len(usable)]]).tolist()
    for low, high in zip(edges[:-1], edges[1:], strict=True):
        for a in range(low, high, GROUP_DOCUMENTS):
            group = usable[a : min(high, a + GROUP_DOCUMENTS)]
            width = int(keys[group[-1]]) * BITS_A_KEY
            number = np.repeat(np.arange(len(group)), begins[group + 1] - begins[group])
            own = np.arange(len(number)) - np.searchsorted(number, number) + begins[group][number]
            bits = np.zeros((width, len(group)), bool)
            reached = _level(frequency[own])
            for level in range(int(reached.max())):
                some = reached > level
                bits[_positions(terms[own[some]], level, width), number[some][:, None]] = True
            slices = np.packbits(bits, axis=1, bitorder="little")
            yield _as_rows(1, width=[width], ids=[ids[group].tobytes()], sizes=[sizes[group].tobytes()], slices=[slices.tobytes()])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held, size, rows = [], 0, 0
    for block in text_blocks(batches):
        sizes, row, terms, frequency = document_terms(block)
        ids = block.rows.column("doc_id")
        held.append((ids.fill_null(0).to_numpy(), ids.is_valid().to_numpy(zero_copy_only=False), sizes, row + rows, terms, frequency))
        size, rows = size + len(block.data), rows + len(sizes)
        if size >= HELD_BYTES:
            yield from _signed(held)
            held, size, rows = [], 0, 0
    if held:
        yield from _signed(held)


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in text_blocks(batches):
        _, row, terms, times = document_terms(block)
        yield pa.RecordBatch.from_arrays([block.rows.column("query").take(pa.array(row)), pa.array(terms.view(np.int64)), pa.array(times)], names=["query", "term", "times"])


def credit(frequency: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to a score, in millionths, by its frequency and the document's relative length in percent."""
    return 1_000_000_000 * frequency // (1000 * frequency + 8 * length)


class Sought:
    """Some queries' terms and weights, and the totals that scores hang on."""

    def __init__(self, table: pa.Table, documents: int, words: int):
        order = np.lexsort((table["term"].to_numpy(), table["query"].to_numpy()))
        self.terms, self.weights = table["term"].to_numpy()[order].view(np.uint64), table["weight"].to_numpy()[order]
        self.queries, begins = np.unique(table["query"].to_numpy()[order], return_index=True)
        self.begins = np.append(begins, len(order)).tolist()
        self.documents, self.words = documents, words

    def of(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        a, b = self.begins[k], self.begins[k + 1]
        return self.terms[a:b], self.weights[a:b]

    def length(self, sizes: np.ndarray) -> np.ndarray:
        return 25 + 75 * sizes * self.documents // self.words

    def bounds(self, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For every group of documents and query (its place here): doc_ids, and a score that each can't exceed."""
        for group in (row for batch in batches for row in batch.to_pylist()):
            ids, sizes = np.frombuffer(group["ids"], np.int64), np.frombuffer(group["sizes"], np.int64)
            slices = np.frombuffer(group["slices"], np.uint8).reshape(group["width"], -1)
            most = [np.minimum(sizes, (2 << level) - 1) for level in range(LEVELS - 1)] + [sizes]
            gains = np.diff([credit(m, self.length(sizes)) for m in most], axis=0, prepend=0)
            for k in range(len(self.queries)):
                terms, weights = self.of(k)
                bound, before = np.zeros(len(ids)), None
                for level in range(LEVELS):
                    present = np.bitwise_and.reduce(slices[_positions(terms, level, len(slices))], axis=1)
                    if before is not None:
                        present &= before
                    left = present.any(axis=1)
                    if not left.any():
                        break
                    terms, weights, before = terms[left], weights[left], present[left]
                    # Whole numbers below 2**53, which doubles add without loss.
                    bound += gains[level] * (weights.astype(float) @ np.unpackbits(before, axis=1, count=len(ids), bitorder="little"))
                yield k, ids, bound


def _pairs(sought: Sought, found: dict[int, tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    query = np.repeat(sought.queries[list(found)], [len(ids) for ids, _ in found.values()])
    ids, bounds = (np.concatenate(x) for x in zip(*found.values(), strict=True))
    return pa.RecordBatch.from_arrays([pa.array(query), pa.array(ids), pa.array(bounds.astype(np.int64))], names=["query", "doc_id", "score"])


def _most_promising(shared: Broadcast, top: int):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for k, ids, bounds in shared.value.bounds(batches):
            some = np.argpartition(-bounds, top)[:top] if len(ids) > top else np.arange(len(ids))
            some = some[bounds[some] > 0]
            if len(some):
                old = best.get(k, (ids[:0], bounds[:0]))
                ids, bounds = np.concatenate([old[0], ids[some]]), np.concatenate([old[1], bounds[some]])
                some = np.argsort(-bounds)[:top]
                best[k] = ids[some], bounds[some]
        if best:
            yield _pairs(shared.value, best)

    return choose


def _not_excluded(shared: Broadcast, least: Broadcast):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, last = least.value
        for k, ids, bounds in shared.value.bounds(batches):
            some = (bounds > scores[k]) | ((bounds == scores[k]) & (ids <= last[k]) & (bounds > 0))
            if some.any():
                yield _pairs(shared.value, {k: (ids[some], bounds[some])})

    return choose


def _score(shared: Broadcast):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sought: Sought = shared.value
        for block in text_blocks(batches):
            sizes, row, terms, frequency = document_terms(block)
            begins, lengths = np.searchsorted(row, np.arange(len(sizes) + 1)).tolist(), sought.length(sizes)
            asked, ids = block.rows.column("queries"), block.rows.column("doc_id")
            out = []
            for r in range(len(sizes)):
                own, times = terms[begins[r] : begins[r + 1]], frequency[begins[r] : begins[r + 1]]
                for query in asked[r].as_py() if len(own) else ():
                    wanted, weights = sought.of(int(np.searchsorted(sought.queries, query)))
                    at = np.minimum(np.searchsorted(own, wanted), len(own) - 1)
                    held = own[at] == wanted
                    out.append((query, ids[r].as_py(), int((weights[held] * credit(times[at[held]], lengths[r])).sum())))
            columns = zip(*out, strict=True) if out else ([], [], [])
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["query", "doc_id", "score"])

    return score


def _exact(documents: DataFrame, pairs: DataFrame, shared: Broadcast) -> DataFrame:
    """The true score of each pair of query and document."""
    asked = stored(pairs.groupBy("doc_id").agg(F.collect_set("query").alias("queries")), "documents-to-score")
    return documents.select("doc_id", "text").join(asked, "doc_id").mapInArrow(_score(shared), _PAIRS)


def _ranked(scores: DataFrame, top: int) -> DataFrame:
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    return scores.where("score > 0").withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)


def ranked_search(documents: DataFrame, queries: DataFrame, key: str = "item_id", top: int = 10) -> DataFrame:
    """``key``, rank, doc_id and score of the ``top`` best documents for each row of ``queries``.

    Terms are runs of digits, letters and non-ASCII characters, with A to Z in lower case. A
    term weighs more the fewer documents hold it, and adds less with each repetition and in
    longer documents; see ``credit``. Equal scores are ordered by doc_id, and documents with
    a score of 0 are left out, so a query may have fewer results or none. Each row of
    ``queries`` is a query of its own, even if its key repeats.

    Null and wordless texts match nothing and count nowhere. Documents without doc_id count
    in the statistics but aren't returned, as nothing could name them; rows that share a
    doc_id are each ranked. Queries are sent to the executors in parts of about
    ``QUERY_TERMS`` terms, each searched in passes of its own. Terms are compared by 64-bit hashes.
    """
    spark = documents.sparkSession
    index = stored(documents.select("doc_id", "text").mapInArrow(_sign, _INDEX), "signatures")
    asked = stored(queries.select(F.monotonically_increasing_id().alias("query"), F.col(key), F.col("text")), "queries")
    terms = stored(asked.select("query", "text").mapInArrow(_query_terms, "query bigint, term bigint, times bigint"), "query-terms")
    total = index.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()

    held = index.select("term", "holders").join(terms.select("term").distinct(), "term", "left_semi").groupBy("term").agg(F.sum("holders").alias("holders"))
    weight = F.floor(1000 * F.ln((2 * F.lit(total.documents) + 2) / (2 * F.col("holders") + 1)))
    weighted = stored(terms.join(held, "term").select("query", "term", (F.col("times") * weight).alias("weight")).where("weight > 0"), "query-weights")

    parts = 1 + weighted.count() // QUERY_TERMS
    groups = index.where("slices is not null").select("width", "ids", "sizes", "slices")
    found = spark.createDataFrame([], f"{_PAIRS}, rank int")
    for part in range(parts):
        table = weighted.where(F.pmod(F.xxhash64("query"), F.lit(parts)) == part).toArrow()
        if not table.num_rows:
            continue
        sought = Sought(table, total.documents, total.words)
        shared = spark.sparkContext.broadcast(sought)
        promising = _ranked(groups.mapInArrow(_most_promising(shared, top), _PAIRS), top)
        last = _ranked(_exact(documents, promising, shared), top).where(F.col("rank") == top).toArrow()
        least = np.zeros(len(sought.queries), np.int64), np.full(len(sought.queries), np.iinfo(np.int64).max)
        at = np.searchsorted(sought.queries, last["query"].to_numpy())
        least[0][at], least[1][at] = last["score"].to_numpy(), last["doc_id"].to_numpy()
        candidates = groups.mapInArrow(_not_excluded(shared, spark.sparkContext.broadcast(least)), _PAIRS)
        found = found.unionByName(stored(_ranked(_exact(documents, candidates, shared), top), "search-results"))
    return asked.select("query", key).join(found, "query").select(key, "rank", "doc_id", "score")
