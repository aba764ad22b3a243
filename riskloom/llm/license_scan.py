"""License scans: find license phrases, notices and texts in documents by diagonal voting.

Every run of GRAM words of a document is hashed and joined with the places of equal runs in the
license texts. Runs that continue each other have the same difference of places, a diagonal, and
vote for it. Words put in or left out move the rest of a text to a diagonal nearby, so diagonals
close together are merged. A text counts as found if enough of it stands in the merged span.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from riskloom.llm.license_texts import PHRASES, TEXTS
from riskloom.llm.storage import table

NOT_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PHRASE_GRAM, GRAM = 2, 5
#: Diagonals at most so many words apart belong to one copy of a text.
SHIFT = 3
#: The least share of a text's runs that a span must hold, and how much longer than the text it may be.
LEAST_SHARE, LONGEST = 0.6, 1.5


def words_of(text: Column) -> Column:
    """Words of a text: letters, digits and all characters beyond ASCII, with A-Z lower-cased."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), NOT_WORDS), "")


def grams(words: Column, size: int) -> Column:
    """All runs of ``size`` words with their places."""
    last = F.size(words) - size
    runs = F.transform(F.sequence(F.lit(0), last), lambda at: F.struct(
        at.alias("at"), F.concat_ws(" ", *[F.get(words, at + step) for step in range(size)]).alias("gram")))
    return F.when(last >= 0, runs).otherwise(F.array().cast("array<struct<at:int,gram:string>>"))


def template_places(spark: SparkSession) -> DataFrame:
    """A row for each run of words in a phrase or text; its size is fixed by license_texts."""
    rows = [(-1, "", None, False, 0, 0, 0)]  # meets the empty run that every document has
    texts = [(label, phrase, PHRASE_GRAM) for phrase, label in PHRASES.items()] + [(*text, GRAM) for text in TEXTS]
    for template, (label, text, size) in enumerate(texts):
        words = re.findall(r"[0-9a-z]+", text.lower())
        runs = len(words) - size + 1
        rows += [(template, " ".join(words[at:at + size]), label, size == PHRASE_GRAM, at, runs, len(words)) for at in range(runs)]
    places = spark.createDataFrame(rows, "template int, gram string, label string, phrase boolean, place int, runs int, length int")
    return places.withColumn("hash", F.xxhash64("gram"))


def license_scan(docs: DataFrame) -> DataFrame:
    """What licenses each row of ``docs`` (doc_id, text) names or holds. NULL texts count as empty.

    ``n_base`` is how often a phrase of PHRASES occurs, ``first_word`` and ``last_word`` are the first
    words of the first and last such place (NULL if none), ``base_labels`` their labels. ``labels`` has
    those of texts found too. ``score`` is the largest share found of any text, 1 with a phrase.
    Repeated and NULL ids keep one row per input row.
    """
    split = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", words_of(F.col("text")).alias("words"))
    # Counted here, so that the array of words isn't copied to each run of them.
    split = split.withColumn("n_words", F.size("words").cast("long"))
    nothing = F.array(F.struct(F.lit(0).alias("at"), F.lit("").alias("gram")))
    words = F.col("words")
    runs = split.select("row", "doc_id", "n_words", F.inline(
        F.concat(nothing, grams(words, PHRASE_GRAM), grams(words, GRAM))))
    places = F.broadcast(template_places(docs.sparkSession))
    # Equal hashes are verified by their words.
    met = runs.withColumn("hash", F.xxhash64("gram")).join(places, ["hash", "gram"])
    text = ("row", "doc_id", "n_words", "template", "label", "phrase", "runs", "length")
    votes = met.groupBy(*text, (F.col("at") - F.col("place")).alias("diagonal")).agg(F.collect_set("place").alias("places"))
    order = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(order) > F.when(F.col("phrase"), 0).otherwise(SHIFT), F.lit(True))
    spans = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(order)).groupBy(*text, "span").agg(
        F.min("diagonal").alias("start"), F.array_distinct(F.flatten(F.collect_list("places"))).alias("places"),
        (F.max(F.col("diagonal") + F.array_max("places")) - F.min(F.col("diagonal") + F.array_min("places"))).alias("extent"))
    share = F.coalesce(F.try_divide(F.size("places"), "runs"), F.lit(0.0))
    found = F.when(F.col("phrase"), share == 1).otherwise((share >= LEAST_SHARE) & (F.col("extent") <= LONGEST * F.col("length")))
    judged = spans.withColumn("share", share).withColumn("found", found & (F.col("template") >= 0)).withColumn(
        "base", F.col("found") & F.col("phrase"))

    def labels(of: str) -> Column:
        return F.array_join(F.array_sort(F.collect_set(F.when(F.col(of), F.col("label")))), ",")

    return judged.groupBy("row", "doc_id", "n_words").agg(
        F.count_if("base").alias("n_base"), F.min(F.when(F.col("base"), F.col("start"))).cast("long").alias("first_word"),
        F.max(F.when(F.col("base"), F.col("start"))).cast("long").alias("last_word"), labels("base").alias("base_labels"),
        labels("found").alias("labels"), F.max(F.when(F.col("found"), F.col("share")).otherwise(0.0)).alias("score")).drop("row")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's license phrases and texts."""
    return license_scan(table(spark, folder, "documents"))
