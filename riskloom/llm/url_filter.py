"""URL filter: host names are split into words, and naive Bayes judges the words of host and path.

Names such as ``freebets`` hide their words. A unigram model, counted over the text of all pages,
gives each way to cut a name its probability, and the Viterbi path is the likeliest cut. A
multinomial naive Bayes model over the words of host and path is then learnt from all URLs: a URL
whose host names a seed word is an example of its class, and words that keep such company are
learnt with it. Listed rules take precedence over the model.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from functools import reduce
from math import log

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riskloom.llm.storage import stored, table

#: Words that name unwanted sites: gambling, adult, medicines, advertising and tracking, spam, fraud.
BLOCKED_WORDS = ("casino poker roulette jackpot slots bet bets betting gamble gambling lottery bingo "
                 "adult porn porno sex sexy xxx nude escort escorts camgirls hookup "
                 "pill pills viagra cialis pharmacy steroids "
                 "ads adserver advert popunder popup track tracker tracking clickbait banner banners "
                 "spam linkfarm backlinks replica warez crack cracked keygen payday loans phishing").split()
#: Words of ordinary sites, so that both classes have examples in any crawl.
ALLOWED_WORDS = ("news blog wiki forum school university college library museum journal science research "
                 "health city council archive docs help support community recipes travel weather history books "
                 "music sport garden art design photo family project open data www mobile").split()
#: Words that only make names of seed words longer; known to the cutting model.
JOINING_WORDS = "free cheap best online win play farm buy top live hot club world my the big super mega x".split()
SEED_COUNT = 50
#: A part of a host name has at most 63 characters, so no longer word can stand in one.
LONGEST_WORD = 63
TOKENS = re.compile(r"[a-z]+|[0-9]+")
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str | Column) -> Column:
    """What stands between ``://`` and the next ``/``, ``?`` or ``#``, A-Z in lower case; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: str | Column) -> Column:
    """What follows the host up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (host and path in one, like ``example.com/en/``) that fits, or NULL."""

    def fits(rule: str) -> Column:
        name, _, rest = rule.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith("/" + rest)

    ordered = sorted(rules, key=len)
    return reduce(lambda rest, rule: F.when(fits(rule), F.lit(rule)).otherwise(rest), ordered, F.lit(None).cast("string"))


def cut(name: str, counts: dict[str, int], total: int) -> list[str]:
    """The likeliest words of a run-together name; ``counts`` has those of its substrings that are words.

    An unknown word costs more with each letter than the letters of known words do.
    """
    unknown = log(total)
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        whole = []
        for start in range(max(0, end - LONGEST_WORD), end):
            count = counts.get(name[start:end])
            cost = log(total / count) if count else unknown + 2.3 * (end - start)
            whole.append((best[start][0] + cost, start))
        best.append(min(whole))
    words, end = [], len(name)
    while end:
        start = best[end][1]
        words.append(name[start:end])
        end = start
    return words[::-1]


def count_page_words(pages: DataFrame) -> DataFrame:
    """(word, n): every word of all pages, and the seed words as if they were common."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def flush() -> pa.RecordBatch:
            words = [word for word in counts if word.isascii() and word.isalpha() and len(word) <= LONGEST_WORD]
            out = pa.RecordBatch.from_arrays([pa.array(words, pa.string()),
                                              pa.array([counts[w] for w in words], pa.int64())], ["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for html in batch["html"].to_pylist():
                counts.update((html or "").lower().split())
                if len(counts) > 300_000:
                    yield flush()
        yield flush()

    words = stored(pages.select("html").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")),
                   "page-words")
    floor = max(SEED_COUNT, (words.agg(F.sum("n")).first()[0] or 0) // 20_000)
    seeds = {*BLOCKED_WORDS, *ALLOWED_WORDS, *JOINING_WORDS}
    common = pages.sparkSession.createDataFrame([(word, floor) for word in sorted(seeds)], "word string, n long")
    return words.unionByName(common).groupBy("word").agg(F.max("n").alias("n"))


def cut_names(names: DataFrame, words: DataFrame) -> DataFrame:
    """(name, words): each of the distinct ``names`` cut by the counts of all ``words``."""
    total = (words.agg(F.sum("n")).first()[0] or 0) + 1

    def substrings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name in batch["name"].to_pylist():
                parts = {name[start:end] for start in range(len(name))
                         for end in range(start + 1, min(len(name), start + LONGEST_WORD) + 1)}
                yield pa.RecordBatch.from_arrays([pa.array([name] * len(parts), pa.string()),
                                                  pa.array(list(parts), pa.string())], ["name", "word"])

    def cut_each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [cut(name, {x["word"]: x["n"] for x in known or ()}, total)
                     for name, known in zip(batch["name"].to_pylist(), batch["known"].to_pylist())]
            yield pa.RecordBatch.from_arrays([batch["name"], pa.array(found, pa.list_(pa.string()))], ["name", "words"])

    known = (names.mapInArrow(substrings, "name string, word string").join(words, "word")
             .groupBy("name").agg(F.collect_list(F.struct("word", "n")).alias("known")))
    return names.join(known, "name", "left").mapInArrow(cut_each, "name string, words array<string>")


def url_words(urls: DataFrame, words: DataFrame) -> DataFrame:
    """(host, path, word, times, blocked, n) for each word of each distinct URL; numbers become ``#``.

    ``n`` is the number of rows with that URL; ``blocked`` says whether its host names a seed word.
    URLs without words have one row, whose word is NULL.
    """
    distinct = stored(urls.groupBy("host", "path").agg(F.count("*").alias("n")), "distinct-urls")

    def tokens(text: Column) -> Column:
        return F.regexp_extract_all(text, F.lit(TOKENS.pattern), F.lit(0))

    hosts = distinct.select("host").distinct()
    parts = hosts.select("host", F.explode_outer(tokens(F.col("host"))).alias("name"))
    names = parts.select("name").where(F.col("name").rlike("^[a-z]")).distinct()
    pieces = parts.join(stored(cut_names(names, words), "cut-names"), "name", "left").select(
        "host", F.coalesce("words", F.when(F.col("name").isNotNull(), F.array(F.lit("#"))), F.array()).alias("words"))
    cut_hosts = pieces.groupBy("host").agg(F.flatten(F.collect_list("words")).alias("host_words"))
    seeds = F.array(*[F.lit(word) for word in BLOCKED_WORDS])
    path_words = F.transform(tokens(F.lower("path")), lambda x: F.when(x.rlike("^[0-9]"), "#").otherwise(x))
    return (distinct.join(cut_hosts, "host")
            .select("host", "path", "n", F.arrays_overlap("host_words", seeds).cast("int").alias("blocked"),
                    F.explode_outer(F.concat("host_words", path_words)).alias("word"))
            .groupBy("host", "path", "n", "blocked", "word").agg(F.count("*").alias("times")))


def word_odds(found: DataFrame) -> tuple[DataFrame, float]:
    """(word, odds): log odds of ``block`` over ``allow`` for each word of ``url_words``; and those of the classes."""
    spark = found.sparkSession
    seeds = spark.createDataFrame([(word, int(word in ALLOWED_WORDS), int(word in BLOCKED_WORDS))
                                   for word in (*ALLOWED_WORDS, *BLOCKED_WORDS)], "word string, allowed long, blocked long")
    seen = F.col("times") * F.col("n")
    counts = stored(found.where("word is not null")
                    .select("word", (seen * (1 - F.col("blocked"))).alias("allowed"), (seen * F.col("blocked")).alias("blocked"))
                    .unionByName(seeds).groupBy("word").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")),
                    "url-word-counts")
    kinds, allowed, blocked = counts.agg(F.count("*"), F.sum("allowed"), F.sum("blocked")).first()
    odds = (F.log((F.col("blocked") + 0.1) / (blocked + 0.1 * kinds))
            - F.log((F.col("allowed") + 0.1) / (allowed + 0.1 * kinds)))
    classes = found.select("host", "path", "n", "blocked").distinct().groupBy("blocked").agg(F.sum("n")).collect()
    rows = {0: 0, 1: 0} | {row[0]: row[1] for row in classes}
    return counts.select("word", odds.alias("odds")), log((rows[1] + 1) / (rows[0] + 1))


def judge_urls(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """(page_id, host, path, rule, verdict, block_log_odds) for each row of ``pages`` (page_id, url, html).

    ``rules`` maps host and path to ``allow`` or ``block``. URLs that are NULL or have no ``://``
    have neither host nor path; with no words to judge, the class shares decide.
    """
    urls = pages.select("page_id", url_host("url").alias("host"), url_path("url").alias("path"))
    found = stored(url_words(urls, stored(count_page_words(pages), "name-words")), "url-words")
    odds, classes = word_odds(found)
    scores = (found.join(odds, "word", "left").groupBy("host", "path")
              .agg((F.coalesce(F.sum(F.col("odds") * F.col("times")), F.lit(0.0)) + classes).alias("block_log_odds")))
    judged = urls.join(scores, ["host", "path"], "left").withColumn(
        "rule", longest_rule(F.col("host"), F.col("path"), list(rules)))
    listed = F.create_map(*[F.lit(x) for pair in rules.items() for x in pair])[F.col("rule")] if rules else F.lit(None)
    model = F.when(F.col("block_log_odds") > 0, "block").otherwise("allow")
    return judged.select("page_id", "host", "path", "rule", F.coalesce(listed, model).alias("verdict"), "block_log_odds")


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL, judged by the crawl's rules and, where none fits, by its words."""
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}
    return judge_urls(table(spark, folder, "pages"), rules)
