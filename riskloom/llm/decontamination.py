"""Benchmark passages in documents, found in a latent space and confirmed word by word.

Passages are TF-IDF vectors over the benchmark's words. A randomised singular value decomposition,
whose products are summed over the cluster, gives their latent space. Every window of every
document is compared with every benchmark passage there by cosine. Near ones must then share a
long common subsequence of words with the passage and hold part of its answer, or without one, some
of its rarest words; rewordings keep both. A passage copied word for word needs no answer. Word
counts and the decomposition cover all documents and all benchmark passages.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from riskloom.llm.storage import stored, table

HALF_WINDOW = 32
PASSAGE_WORDS = 48
DIMENSIONS = 192
MIN_COSINE = 0.25
MIN_COMMON = 0.55
MIN_ANSWER = 0.4
COPIED = 0.95
KEY_WORDS = 5
BLOCK_PASSAGES = 5_000
BLOCK_WORDS = 50_000
TOKENS_AT_ONCE = 100_000
COSINES_AT_ONCE = 4_000_000
DOCUMENTS_AT_ONCE = 200
#: So many of the most common words are counted in dense matrices, for windows and for whole documents.
COMMON_IN_WINDOWS = 384
COMMON_IN_DOCUMENTS = 4_096
COUNTS_AT_ONCE = 2_000_000
MARKS = bytes(32 if chr(code) in "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~" else code for code in range(256))
LEAK_SCHEMA = "doc_id long, item_id long, first_word long, cosine double, common_share double, answer_share double"


def words_of(text: str | None) -> list[bytes]:
    """Lower-case words without ASCII punctuation."""
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(MARKS).split()


@dataclass
class Benchmark:
    """Passages of one block of benchmark items, as numbers of the words they use."""

    numbers: dict[bytes, int] = field(default_factory=dict)
    items: list[int] = field(default_factory=list)
    passages: list[np.ndarray] = field(default_factory=list)
    answers: list[np.ndarray] = field(default_factory=list)
    weights: np.ndarray | None = None
    axes: np.ndarray | None = None
    latent: np.ndarray | None = None

    def add(self, item: int, text: str | None, answer: str | None) -> None:
        """Long items are cut into passages of PASSAGE_WORDS; the last one ends with the item."""
        numbered = [self.numbers.setdefault(word, len(self.numbers)) for word in words_of(text)]
        said = np.array([self.numbers.setdefault(word, len(self.numbers)) for word in words_of(answer)], np.int32)
        for start in range(0, len(numbered), PASSAGE_WORDS):
            start = max(0, min(start, len(numbered) - PASSAGE_WORDS))
            self.items.append(item)
            self.passages.append(np.array(numbered[start:start + PASSAGE_WORDS], np.int32))
            self.answers.append(said)

    def full(self) -> bool:
        return len(self.passages) >= BLOCK_PASSAGES or len(self.numbers) >= BLOCK_WORDS

    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Words of all passages, and the passage of each."""
        return np.concatenate(self.passages), np.repeat(np.arange(len(self.passages)), [len(p) for p in self.passages])

    def norms(self) -> np.ndarray:
        """Lengths of the passages' TF-IDF vectors, as a column."""
        ids, rows = self.tokens()
        cells, times = np.unique(rows * len(self.numbers) + ids, return_counts=True)
        squares = (times * self.weights[cells % len(self.numbers)]) ** 2
        return np.sqrt(np.bincount(cells // len(self.numbers), squares)).clip(1e-9).astype(np.float32)[:, None]

    def projected(self, columns: np.ndarray) -> np.ndarray:
        """Unit TF-IDF vectors of the passages, as rows, times ``columns``."""
        ids, rows = self.tokens()
        return half_sums(ids, rows, len(self.passages), columns * self.weights[:, None]) / self.norms()

    def power_step(self, columns: np.ndarray) -> np.ndarray:
        """``projected(columns)`` times the transpose of the same vectors: a row for each word."""
        product = np.zeros(columns.shape)
        add_by_word(product, *self.tokens(), self.projected(columns) / self.norms(), self.weights)
        return product


def numbered_documents(docs: DataFrame, numbers: dict[bytes, int]) -> DataFrame:
    """(doc_id, words): the benchmark's number of each word as an int32, -1 for words that it lacks."""
    shared = docs.sparkSession.sparkContext.broadcast(numbers)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
                part = batch.slice(at, DOCUMENTS_AT_ONCE)
                texts = map(words_of, part["text"].to_pylist())
                rows = [np.fromiter(map(shared.value.get, words, repeat(-1)), np.int32, len(words)).tobytes() for words in texts]
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(rows, pa.binary())], ["doc_id", "words"])

    return docs.select("doc_id", "text").mapInArrow(number, "doc_id long, words binary")


def document_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """A few numbered documents at a time, with the word numbers of each."""
    for batch in batches:
        for at in range(0, batch.num_rows, DOCUMENTS_AT_ONCE):
            part = batch.slice(at, DOCUMENTS_AT_ONCE)
            yield part, [np.frombuffer(words, np.int32) for words in part["words"].to_pylist()]


def known_words(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Benchmark words of texts, and the text of each."""
    ids = np.concatenate(texts)
    known = ids >= 0
    return ids[known], np.repeat(np.arange(len(texts)), [len(text) for text in texts])[known]


def numbered_windows(texts: list[np.ndarray]):
    """Benchmark words of texts: their numbers and places in each text; all numbers, the half-window of each; half-windows a text.

    A window is two neighbouring halves, so windows overlap by half.
    """
    places = [np.flatnonzero(text >= 0) for text in texts]
    found = [text[at] for text, at in zip(texts, places)]
    counts = np.array([-(-len(text) // HALF_WINDOW) for text in texts])
    halves = [first + at // HALF_WINDOW for first, at in zip(np.cumsum(counts) - counts, places)]
    return found, places, np.concatenate(found), np.concatenate(halves), counts


def common_columns(weights: np.ndarray, most: int) -> np.ndarray:
    """For each word, its column in a matrix of the ``most`` common words' counts; -1 for all others."""
    columns = np.full(len(weights), -1)
    common = np.argsort(weights, kind="stable")[:most]
    columns[common] = np.arange(len(common))
    return columns


def common_counts(ids: np.ndarray, rows: np.ndarray, columns: np.ndarray, n_rows: int):
    """Counts of the common words in each of the ascending ``rows``, a bounded number of rows at a time.

    Gives the counts of these rows, and the words that are not counted there with their rows among these.
    """
    width = int(columns.max()) + 1
    step = max(1, COUNTS_AT_ONCE // width)
    for start in range(0, n_rows, step):
        low, high = np.searchsorted(rows, (start, start + step))
        part, own, size = ids[low:high], rows[low:high] - start, min(step, n_rows - start)
        column = columns[part]
        common = column >= 0
        counts = np.bincount(own[common] * width + column[common], minlength=size * width)
        yield counts.reshape(size, width).astype(np.float32), part[~common], own[~common]


def half_sums(ids: np.ndarray, halves: np.ndarray, n_halves: int, rows: np.ndarray) -> np.ndarray:
    """Sum of ``rows[id]`` over the words of each half-window, a bounded number of words at a time."""
    sums = np.zeros((n_halves, rows.shape[1]), np.float32)
    for start in range(0, len(ids), TOKENS_AT_ONCE):
        part = halves[start:start + TOKENS_AT_ONCE]
        firsts = np.flatnonzero(np.diff(part, prepend=-1))
        sums[part[firsts]] += np.add.reduceat(rows[ids[start:start + TOKENS_AT_ONCE]], firsts, axis=0)
    return sums


def add_by_word(product: np.ndarray, ids: np.ndarray, rows: np.ndarray, values: np.ndarray, weights: np.ndarray) -> None:
    """Add ``values[row]`` times the word's weight to the word's row of ``product``, for each word of each row."""
    for start in range(0, len(ids), TOKENS_AT_ONCE):
        words = ids[start:start + TOKENS_AT_ONCE]
        order = np.argsort(words, kind="stable")
        firsts = np.flatnonzero(np.diff(words[order], prepend=-1))
        parts = values[rows[start:start + TOKENS_AT_ONCE][order]] * weights[words[order]][:, None]
        product[words[order][firsts]] += np.add.reduceat(parts, firsts, axis=0)


def window_sums(halves: np.ndarray) -> np.ndarray:
    """Windows from half-windows; the last half of a text stands with the next text's first."""
    return halves + np.concatenate([halves[1:], np.zeros((1, halves.shape[1]), halves.dtype)])


def word_weights(numbered: DataFrame, vocabulary: int) -> np.ndarray:
    """Inverse document frequency of each benchmark word over all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(vocabulary + 1, np.int64)
        for part, texts in document_parts(batches):
            ids, docs = known_words(texts)
            seen += np.bincount(np.unique(docs * vocabulary + ids) % vocabulary, minlength=vocabulary + 1)
            seen[-1] += part.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(seen))), pa.array(seen)], ["word", "n"])

    rows = numbered.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(vocabulary + 1)
    counts[rows["word"].to_numpy(int)] = rows["n"].to_numpy(float)
    return np.log((counts[-1] + 1) / (counts[:-1] + 0.5)).clip(1e-3).astype(np.float32)


def latent_axes(numbered: DataFrame, benchmark: Benchmark, dimensions: int, seed: int = 7) -> np.ndarray:
    """Leading right singular vectors of the TF-IDF matrix of all documents and passages, as columns.

    One randomised power step: each task multiplies its documents with a random matrix and back, and
    the products, as large as the benchmark's vocabulary, are added up. The benchmark's own
    passages weigh as much as all documents, so that the space can tell them apart.
    """
    vocabulary = len(benchmark.numbers)
    width = min(dimensions, vocabulary)
    start = np.random.default_rng(seed).standard_normal((vocabulary, width)).astype(np.float32)
    start = np.linalg.qr(benchmark.power_step(start) + 1e-3 * start)[0].astype(np.float32)
    shared = numbered.sparkSession.sparkContext.broadcast((benchmark.weights, start))

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, random = shared.value
        columns = common_columns(weights, COMMON_IN_DOCUMENTS)
        common = np.argsort(weights, kind="stable")[:COMMON_IN_DOCUMENTS]
        weighted = random * weights[:, None]
        product, mass = np.zeros((vocabulary, width), np.float64), 0.0
        for _, texts in document_parts(batches):
            for counts, ids, rows in common_counts(*known_words(texts), columns, len(texts)):
                cells, times = np.unique(rows * vocabulary + ids, return_counts=True)
                squares = counts ** 2 @ weights[common] ** 2 + np.bincount(
                    cells // vocabulary, (times * weights[cells % vocabulary]) ** 2, len(counts))
                seen = (counts @ weighted[common] + half_sums(ids, rows, len(counts), weighted)) / squares.clip(1e-9)[:, None]
                product[common] += counts.T @ seen * weights[common][:, None]
                add_by_word(product, ids, rows, seen, weights)
                mass += np.count_nonzero(squares)
        used = np.flatnonzero(product.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array([*used.tolist(), vocabulary]), pa.array([*product[used], np.full(width, mass)], pa.list_(pa.float64()))],
            ["word", "row"])

    parts = numbered.mapInArrow(multiply, "word long, row array<double>")
    sums = parts.groupBy("word").agg(F.array(*[F.sum(F.col("row")[k]) for k in range(width)]).alias("row")).toPandas()
    total = np.zeros((vocabulary + 1, width))
    if len(sums):
        total[sums["word"].to_numpy(int)] = np.array(sums["row"].tolist())
    weight = max(1.0, total[-1, 0]) / len(benchmark.passages)
    return np.linalg.qr(total[:-1] + weight * benchmark.power_step(start))[0].astype(np.float32)


def common_words(passage: np.ndarray, words: np.ndarray) -> int:
    """Length of the longest common subsequence, a bit for each word of the passage."""
    masks: dict[int, int] = {}
    for at, word in enumerate(passage.tolist()):
        masks[word] = masks.get(word, 0) | 1 << at
    full = (1 << len(passage)) - 1
    state = full
    for word in words.tolist():
        if mask := masks.get(word):
            same = state & mask
            state = (state + same | state - same) & full
    return len(passage) - state.bit_count()


def near_passages(windows: np.ndarray, latent: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Windows with the passages whose cosine is at least MIN_COSINE, and these cosines; compares in bounded blocks."""
    step = max(1, COSINES_AT_ONCE // len(latent))
    for start in range(0, len(windows), step):
        part = windows[start:start + step]
        cosines = (part @ latent.T) / np.maximum(np.linalg.norm(part, axis=1, keepdims=True), 1e-9)
        found, passages = np.nonzero(cosines >= MIN_COSINE)
        firsts = np.flatnonzero(np.diff(found, prepend=-1)).tolist()
        for first, end in zip(firsts, [*firsts[1:], len(found)]):
            yield start + int(found[first]), passages[first:end], cosines[found[first], passages[first:end]]


def find_leaks(numbered: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Rows of LEAK_SCHEMA: for each document and item in it, the passage that agrees best."""
    shared = numbered.sparkSession.sparkContext.broadcast(benchmark)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = shared.value
        rows = bench.axes * bench.weights[:, None]
        columns = common_columns(bench.weights, COMMON_IN_WINDOWS)
        common_rows = rows[np.argsort(bench.weights, kind="stable")[:COMMON_IN_WINDOWS]]
        present = np.zeros(len(bench.numbers) + 1, bool)
        lengths = np.array([len(passage) for passage in bench.passages])
        padded = np.full((len(lengths), PASSAGE_WORDS), len(bench.numbers))  # the number of no word
        padded[np.arange(PASSAGE_WORDS) < lengths[:, None]] = np.concatenate(bench.passages)
        for part, texts in document_parts(batches):
            found, places, ids, halves, counts = numbered_windows(texts)
            if not len(ids):
                continue
            sums = window_sums(np.concatenate([
                often @ common_rows + half_sums(rare, own, len(often), rows)
                for often, rare, own in common_counts(ids, halves, columns, int(counts.sum()))]))
            ends = np.cumsum(counts)
            best: dict[tuple[int, int], tuple] = {}
            for window, near, cosines in near_passages(sums, bench.latent):
                doc = int(np.searchsorted(ends, window, "right"))
                first = (window - int(ends[doc] - counts[doc])) * HALF_WINDOW
                low, high = np.searchsorted(places[doc], (first - HALF_WINDOW, first + 3 * HALF_WINDOW))
                region = found[doc][low:high]
                present[region] = True
                # The common subsequence can't be longer than the number of words that are there.
                there = np.count_nonzero(present[padded[near]], axis=1) >= MIN_COMMON * lengths[near]
                for passage, cosine in zip(near[there].tolist(), cosines[there].tolist()):
                    share = common_words(bench.passages[passage], region) / len(bench.passages[passage])
                    answer = float(present[bench.answers[passage]].mean())
                    if share >= MIN_COMMON and (answer >= MIN_ANSWER or share >= COPIED):
                        key, row = (doc, bench.items[passage]), (share, answer, first, cosine)
                        best[key] = max(best.get(key, row), row)
                present[region] = False
            names = part["doc_id"].to_pylist()
            yield pa.RecordBatch.from_pylist(
                [{"doc_id": names[doc], "item_id": item, "first_word": first, "cosine": cosine,
                  "common_share": share, "answer_share": answer}
                 for (doc, item), (share, answer, first, cosine) in best.items()],
                schema=pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64()),
                                  ("cosine", pa.float64()), ("common_share", pa.float64()), ("answer_share", pa.float64())]))

    return numbered.mapInArrow(search, LEAK_SCHEMA)


def benchmark_blocks(benchmark: DataFrame) -> Iterator[Benchmark]:
    """The benchmark in blocks of bounded size; only one is in memory at a time."""
    has_answer = "answer" in benchmark.columns
    block = Benchmark()
    for row in benchmark.select("item_id", "text", *["answer"] * has_answer).where("item_id is not null").toLocalIterator():
        block.add(row["item_id"], row["text"], row["answer"] if has_answer else None)
        if block.full():
            yield block
            block = Benchmark()
    if block.passages:
        yield block


def prepare(block: Benchmark, numbered: DataFrame, dimensions: int) -> None:
    """Give a block its word weights, the key words of items without an answer, and its latent space."""
    block.weights = word_weights(numbered, len(block.numbers))
    for at, (passage, answer) in enumerate(zip(block.passages, block.answers)):
        if not len(answer):
            distinct = np.unique(passage)
            block.answers[at] = distinct[np.argsort(-block.weights[distinct], kind="stable")[:KEY_WORDS]]
    block.axes = latent_axes(numbered, block, dimensions)
    latent = block.projected(block.axes)
    block.latent = latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """Benchmark items found in ``docs`` (doc_id, text), a row for each doc_id and item.

    ``benchmark`` has item_id and text, and may have an answer. It is taken in blocks of about
    BLOCK_PASSAGES passages or BLOCK_WORDS different words, and all documents are searched for
    each. Items and documents that are NULL or have no words match nothing; items with the same
    text are all reported. Documents that share a doc_id, or have none, are reported as one.
    """
    found = docs.sparkSession.createDataFrame([], LEAK_SCHEMA)
    for block in benchmark_blocks(benchmark):
        numbered = numbered_documents(docs, block.numbers).persist(StorageLevel.DISK_ONLY)
        prepare(block, numbered, dimensions)
        found = found.unionByName(stored(find_leaks(numbered, block), "leaks"))
        numbered.unpersist()
    return found.groupBy("doc_id", "item_id").agg(*[F.max_by(name, "common_share").alias(name) for name in (
        "first_word", "cosine", "answer_share")], F.max("common_share").alias("common_share"))


def leaking_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    return benchmark_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
