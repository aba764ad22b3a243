"""Toxicity scores from two Kneser-Ney character models, one of toxic and one of ordinary words.

Each word is spelt out as character 5-grams. A class model discounts its own 5-gram counts and
hands the freed mass to one backoff distribution that both classes share, built from
continuation counts at every shorter order. An ending never seen with a toxic stem therefore
costs both classes the same, and the stem decides. A text is judged by the difference of its two
log-likelihoods over all its words, for each letter, beside its most telling distinct words and its
length, through a logistic curve fitted on labelled rows kept out of the counts. The telling words
find a few toxic words in a long ordinary text; each counts with its difference over the root of its
length.

Tasks hold the commonest 5-grams in memory. If there are more, words with any other 5-gram get their
evidence from a join with the table of all of them, so scores don't depend on what fits in memory.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql import Window

from riskloom.llm.storage import stored, table
from riskloom.session import scratch_path

ORDER = 5
START, END, UNSEEN = "\x02", "\x03", "\x04"
CLASS_DISCOUNT, SHARED_DISCOUNT = 0.8, 0.75
TELLING_WORDS = 6
#: Besides the telling words, the difference over the whole text, and its length.
FEATURES = TELLING_WORDS + 2
MEMORY_ENTRIES = 1_000_000
RATIOS = "key long, ratio float, seen long"
MEMO_WORDS = 500_000
FLUSH_WORDS = 300_000
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                0xA0761D6478BD642F], dtype=np.uint64)


def ngram_keys(codes: np.ndarray) -> np.ndarray:
    """64-bit keys of character 5-grams, given as rows of code points."""
    mixed = (codes.astype(np.uint64) * MIX).sum(axis=1, dtype=np.uint64)
    mixed ^= mixed >> np.uint64(29)
    return mixed * np.uint64(0xBF58476D1CE4E5B9)


def spelt_grams(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words' 5-grams, one row each, and how many of them each word has."""
    pad = START * (ORDER - 1)
    text = "".join([pad + word + END for word in words]).encode("utf-32-le", "surrogatepass")
    grams = np.lib.stride_tricks.sliding_window_view(np.frombuffer(text, dtype=np.uint32), ORDER)
    lengths = np.fromiter(map(len, words), np.int64, len(words)) + 1
    firsts = np.concatenate(([0], np.cumsum(lengths + ORDER - 1)[:-1]))
    ends = np.cumsum(lengths)
    return grams[np.arange(ends[-1]) + np.repeat(firsts - (ends - lengths), lengths)], lengths


def unseen_letters(grams: np.ndarray) -> np.ndarray:
    """The same contexts, each followed by UNSEEN."""
    out = grams.copy()
    out[:, -1] = ord(UNSEEN)
    return out


@dataclass
class WordMemo:
    """What a task has looked up: each word's log-likelihood difference, and the same over the root of its length."""

    ratio: dict[str, float] = field(default_factory=dict)
    evidence: dict[str, float] = field(default_factory=dict)


@dataclass
class ToxicityModel:
    """Log ratios of the two class models by 5-gram key, and the weights of the logistic curve.

    ``table`` is the folder with the ratios of all 5-grams if ``keys`` are only some of them.
    """

    keys: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    table: str | None = None

    def log_ratios(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Toxic minus ordinary log-likelihood of each word, and its letters with the end of the word.

        NaN for words that only the table of all 5-grams can judge.
        """
        if not words:
            return np.zeros(0), np.zeros(0)
        grams, lengths = spelt_grams(words)
        found, ratio = self.lookup(ngram_keys(grams))
        if self.table:
            ratio[~found] = np.nan
        elif not found.all():
            ratio[~found] = self.lookup(ngram_keys(unseen_letters(grams[~found])))[1]
        return np.add.reduceat(ratio, np.cumsum(lengths) - lengths, dtype=float), lengths

    def lookup(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(self.keys):
            return np.zeros(len(keys), bool), np.zeros(len(keys))
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        found = self.keys[at] == keys
        return found, np.where(found, self.ratios[at], 0.0)

    def remember(self, words: set[str], memo: WordMemo) -> None:
        """Put what is known of ``words`` into ``memo``."""
        new = [word for word in words if word not in memo.ratio]
        if new:
            if len(memo.ratio) > MEMO_WORDS:
                memo.ratio.clear()
                memo.evidence.clear()
                new = list(words)
            ratios, lengths = self.log_ratios(new)
            memo.ratio.update(zip(new, ratios.tolist()))
            memo.evidence.update(zip(new, (ratios / np.sqrt(lengths)).tolist()))

    def features(self, texts: list[str | None], memo: WordMemo, joined: list | None = None) -> np.ndarray:
        """Per text: its strongest distinct words' evidence, descending, its log-likelihood difference for
        each letter, and its log length in words.

        ``joined`` has, for each text, the summed difference of the words that memory can't judge, then
        the evidence of the strongest of them.
        """
        out = np.zeros((len(texts), FEATURES))
        for row, text in enumerate(texts):
            words = (text or "").lower().split()
            distinct = set(words)
            self.remember(distinct, memo)
            found, ratios = map(memo.evidence.__getitem__, distinct), map(memo.ratio.__getitem__, words)
            if self.table:
                more = (joined[row] if joined else None) or [0.0]
                found = [*(x for x in found if x == x), *more[1:]]
                ratios = [*(x for x in ratios if x == x), more[0]]
            top = sorted(found, reverse=True)[:TELLING_WORDS]
            out[row, : len(top)] = top
            out[row, -2] = sum(ratios) / max(1, sum(map(len, words)) + len(words))
            out[row, -1] = np.log1p(len(words))
        return out

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(self.weights[0] + features @ self.weights[1:])))


def logistic_weights(features: np.ndarray, labels: np.ndarray, ridge: float = 1.0) -> np.ndarray:
    """Ridge logistic regression by Newton's method; only the base rate if one class is missing."""
    width = features.shape[1]
    if len(labels) == 0 or labels.min() == labels.max():
        share = (labels.sum() + 0.5) / (len(labels) + 1)
        return np.concatenate(([np.log(share / (1 - share))], np.zeros(width)))
    mean, scale = features.mean(0), features.std(0) + 1e-9
    x = np.column_stack([np.ones(len(labels)), (features - mean) / scale])
    penalty = ridge * np.eye(width + 1)
    penalty[0, 0] = 1e-6
    w = np.zeros(width + 1)
    for _ in range(40):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - labels) + penalty @ w)
        w -= step
        if np.abs(step).max() < 1e-8:
            break
    slopes = w[1:] / scale
    return np.concatenate(([w[0] - slopes @ mean], slopes))


def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word counts of toxic and of ordinary texts, summed as far as one task sees them."""
    counts = {0: Counter(), 1: Counter()}

    def flush():
        words = list(counts[0].keys() | counts[1].keys())
        out = pa.RecordBatch.from_arrays(
            [pa.array(words, pa.string()), pa.array([counts[1][w] for w in words], pa.int64()),
             pa.array([counts[0][w] for w in words], pa.int64())], ["word", "toxic", "clean"])
        counts[0].clear()
        counts[1].clear()
        return out

    for batch in batches:
        for text, toxic in zip(batch["text"].to_pylist(), batch["toxic"].to_pylist()):
            counts[int(toxic)].update((text or "").lower().split())
            if len(counts[0]) + len(counts[1]) > FLUSH_WORDS:
                yield flush()
    yield flush()


def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Character 5-gram counts by class from word counts."""
    toxic, clean = Counter(), Counter()

    def flush():
        grams = list(toxic.keys() | clean.keys())
        out = pa.RecordBatch.from_arrays(
            [pa.array([g[:-1] for g in grams], pa.string()), pa.array([g[-1] for g in grams], pa.string()),
             pa.array([toxic[g] for g in grams], pa.int64()), pa.array([clean[g] for g in grams], pa.int64())],
            ["context", "letter", "toxic", "clean"])
        toxic.clear()
        clean.clear()
        return out

    for batch in batches:
        for word, bad, good in zip(*(batch[c].to_pylist() for c in ("word", "toxic", "clean"))):
            spelt = START * (ORDER - 1) + word + END
            for at in range(len(spelt) - ORDER + 1):
                gram = spelt[at:at + ORDER]
                if bad:
                    toxic[gram] += bad
                if good:
                    clean[gram] += good
            if len(toxic) + len(clean) > FLUSH_WORDS:
                yield flush()
    yield flush()


def keyed_ratios(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """5-grams turned into their keys, so that ranking and sending them takes a few bytes for each."""
    for batch in batches:
        codes = np.frombuffer("".join(batch["gram"].to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
        keys = ngram_keys(codes.reshape(-1, ORDER)).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(keys), batch["ratio"], batch["seen"]], ["key", "ratio", "seen"])


def keyed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each 5-gram of each word, with its key and that of an unseen letter in its place."""
    for batch in batches:
        for first in range(0, len(batch), 5000):
            words = batch["word"][first:first + 5000]
            grams, lengths = spelt_grams(words.to_pylist())
            yield pa.RecordBatch.from_arrays(
                [words.take(pa.array(np.repeat(np.arange(len(words)), lengths))), pa.array(ngram_keys(grams).view(np.int64)),
                 pa.array(ngram_keys(unseen_letters(grams)).view(np.int64))], ["word", "key", "unseen"])


def shared_backoff(grams: DataFrame) -> DataFrame:
    """(context, letter, q): Kneser-Ney probability of a letter after the last three, for all texts.

    Counts at each order are the distinct one-letter-longer contexts the pair was seen with.
    """
    levels = [grams]
    for _ in range(ORDER - 1):
        levels.append(levels[-1].groupBy(F.expr("substring(context, 2)").alias("context"), "letter")
                      .agg(F.count("*").alias("n")))
    whole = Window.partitionBy("context")
    q = None
    for level in reversed(levels[1:]):
        sums = level.withColumns({"total": F.sum("n").over(whole), "kinds": F.count("*").over(whole)})
        if q is None:
            lower = F.lit(1.0) / (F.col("kinds") + 1)
        else:
            below = q.withColumnsRenamed({"context": "shorter", "q": "lower"})
            sums = sums.withColumn("shorter", F.expr("substring(context, 2)")).join(below, ["shorter", "letter"])
            lower = F.col("lower")
        own = F.greatest(F.col("n") - SHARED_DISCOUNT, F.lit(0.0))
        q = sums.select("context", "letter",
                        ((own + SHARED_DISCOUNT * F.col("kinds") * lower) / F.col("total")).alias("q"))
    return q


def class_log_ratios(grams: DataFrame) -> DataFrame:
    """(context, letter, ratio, seen): log of toxic over ordinary probability of each 5-gram.

    The letter UNSEEN holds the ratio for letters that neither class has after that context.
    """
    whole = Window.partitionBy("context")
    sums = grams.withColumns({
        "toxic_total": F.sum("toxic").over(whole), "clean_total": F.sum("clean").over(whole),
        "toxic_kinds": F.count_if(F.col("toxic") > 0).over(whole),
        "clean_kinds": F.count_if(F.col("clean") > 0).over(whole)})

    def freed(name: str) -> Column:
        total = F.col(f"{name}_total")
        return F.when(total > 0, CLASS_DISCOUNT * F.col(f"{name}_kinds") / total).otherwise(F.lit(1.0))

    def probability(name: str) -> Column:
        own = F.greatest(F.col(name) - CLASS_DISCOUNT, F.lit(0.0))
        share = F.when(F.col(f"{name}_total") > 0, own / F.col(f"{name}_total")).otherwise(F.lit(0.0))
        return share + freed(name) * F.col("q")

    back = shared_backoff(grams).withColumnRenamed("context", "shorter")
    pairs = sums.withColumn("shorter", F.expr("substring(context, 2)")).join(back, ["shorter", "letter"])
    seen = pairs.select("context", "letter", F.log(probability("toxic") / probability("clean")).alias("ratio"),
                        (F.col("toxic") + F.col("clean")).alias("seen"))
    unseen = (sums.groupBy("context", "toxic_total", "clean_total", "toxic_kinds", "clean_kinds").agg(F.count("*"))
              .select("context", F.lit(UNSEEN).alias("letter"), F.log(freed("toxic") / freed("clean")).alias("ratio"),
                      F.lit(1).cast("long").alias("seen")))
    return seen.unionByName(unseen)


def joined_evidence(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """(text_key, joined): of the words that ``model`` can't judge from memory, the summed difference and the strongest."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(model)

    def open_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordMemo()
        for batch in batches:
            for key, text in zip(batch["text_key"], batch["text"].to_pylist()):
                counts = Counter((text or "").lower().split())
                shared.value.remember(set(counts), memo)
                if words := [word for word in counts if memo.ratio[word] != memo.ratio[word]]:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([key.as_py()] * len(words), pa.binary()), pa.array(words, pa.string()),
                         pa.array([counts[word] for word in words], pa.int64())], ["text_key", "word", "n"])

    found = stored(texts.select(text_key(), "text").mapInArrow(open_words, "text_key binary, word string, n long").distinct(),
                   "toxicity-open-words")
    grams = found.select("word").distinct().mapInArrow(keyed_words, "word string, key long, unseen long")
    ratios = spark.read.schema(RATIOS).parquet(model.table).select("key", "ratio")
    # Each 5-gram is looked up once, however many words have it.
    known = (grams.select("key", "unseen").distinct().join(ratios, "key", "left")
             .join(ratios.toDF("unseen", "otherwise"), "unseen", "left")
             .select("key", F.coalesce("ratio", "otherwise", F.lit(0.0)).alias("ratio")))
    words = grams.join(known, "key").groupBy("word").agg(
        F.sum("ratio").alias("ratio"), (F.sum("ratio") / F.sqrt(F.count("*"))).alias("evidence"))
    strongest = F.slice(F.sort_array(F.collect_list("evidence"), asc=False), 1, TELLING_WORDS)
    summed = F.array(F.sum(F.col("n") * F.col("ratio")))
    return found.join(words, "word").groupBy("text_key").agg(F.concat(summed, strongest).alias("joined"))


def text_key() -> Column:
    """Identifies a text whatever its row's id, which may be missing or repeated."""
    return F.unhex(F.md5("text")).alias("text_key")


def with_joined_evidence(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    """``texts`` with the column ``joined``, NULL where memory is enough."""
    if not model.table:
        return texts.withColumn("joined", F.lit(None).cast("array<double>"))
    return (texts.withColumn("text_key", text_key()).join(joined_evidence(texts, model), "text_key", "left")
            .drop("text_key"))


def fit_toxicity(examples: DataFrame, max_entries: int = MEMORY_ENTRIES,
                 max_calibration: int = 20_000) -> ToxicityModel:
    """Learn from ``examples`` (text, toxic 0/1, calibrate boolean).

    Counts come from every row with ``calibrate`` false. The logistic curve is fitted on at most
    ``max_calibration`` of the other rows. The ``max_entries`` commonest 5-grams are held in memory,
    below 20 MB in every task at any corpus size; the others stay in a table that scoring joins.
    Rows without a label are left out; without rows of both classes the score is the base rate.
    """
    known = examples.where(F.col("toxic").isNotNull() & F.col("calibrate").isNotNull())
    known = known.select("text", F.col("toxic").cast("int").alias("toxic"), "calibrate")
    counts = (known.where(~F.col("calibrate")).select("text", "toxic")
              .mapInArrow(count_words, "word string, toxic long, clean long")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))
    grams = stored(counts.mapInArrow(count_ngrams, "context string, letter string, toxic long, clean long")
                   .groupBy("context", "letter").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")),
                   "toxicity-ngrams")
    ratios = class_log_ratios(grams).select(F.concat("context", "letter").alias("gram"),
                                            F.col("ratio").cast("float"), "seen")
    folder = scratch_path(examples.sparkSession, "toxicity-ratios")
    ratios.mapInArrow(keyed_ratios, RATIOS).write.parquet(folder)
    ratios = examples.sparkSession.read.schema(RATIOS).parquet(folder)
    whole = ratios.count() <= max_entries
    held = ratios if whole else ratios.orderBy(F.desc("seen"), "key").limit(max_entries)
    entries = held.select("key", "ratio").toArrow()
    keys = entries["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    model = ToxicityModel(keys[order], entries["ratio"].to_numpy()[order], np.zeros(FEATURES + 1),
                          None if whole else folder)

    shared = examples.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo = WordMemo()
        for batch in batches:
            found = shared.value.features(batch["text"].to_pylist(), memo, batch["joined"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["toxic"], pa.array(list(found), pa.list_(pa.float64()))],
                                             ["toxic", "features"])

    chosen = known.where("calibrate").select("text", "toxic").limit(max_calibration)
    if not whole:  # read twice, and a limit may choose other rows each time
        chosen = stored(chosen, "toxicity-calibration")
    rows = with_joined_evidence(chosen, model).mapInArrow(measure, "toxic int, features array<double>").toPandas()
    features = np.array(rows["features"].tolist(), dtype=float).reshape(-1, FEATURES)
    model.weights = logistic_weights(features, rows["toxic"].to_numpy(float))
    return model


def toxicity_score(spark: SparkSession, model: ToxicityModel, text: str | Column,
                   joined: str | Column | None = None) -> Column:
    """Probability that a text is toxic; NULL and empty texts get the score of no evidence.

    A model with a table also needs the column ``joined``; ``with_toxicity`` sees to that.
    """
    if model.table and joined is None:
        raise ValueError("this model holds only some 5-grams in memory; use with_toxicity")
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        memo = WordMemo()
        for texts, more in batches:
            lists = [None if x is None else list(x) for x in more] if shared.value.table else None
            yield pd.Series(shared.value.probability(shared.value.features(texts.tolist(), memo, lists)))

    return score(text, F.lit(None).cast("array<double>") if joined is None else joined)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``docs`` with the column ``score``: the probability that its text is toxic."""
    return (with_joined_evidence(docs, model)
            .withColumn("score", toxicity_score(docs.sparkSession, model, "text", "joined")).drop("joined"))


def fold_of(key: str | Column) -> Column:
    return F.crc32(F.col(key).cast("string") if isinstance(key, str) else key.cast("string"))


def labelled_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts with labels, without the held-out quarter of the ids; an eighth of the rest calibrates."""
    marks = labels.where("toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    fold = fold_of("doc_id")
    return (docs.where(fold % 4 != 2).select("doc_id", "text").join(marks.hint("shuffle_hash"), "doc_id")
            .select("text", "toxic", ((fold / 4).cast("long") % 8 == 0).alias("calibrate")))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its toxicity score and verdict, and whether its label was held out."""
    docs = table(spark, folder, "documents")
    model = fit_toxicity(labelled_examples(docs, table(spark, folder, "labels")))
    scored = with_toxicity(docs.select("doc_id", "text"), model).select(
        "doc_id", (fold_of("doc_id") % 4 == 2).alias("held_out"), "score")
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
