"""Personal data: generous patterns propose spans, boosted trees choose among them.

Addresses, network addresses, card and telephone numbers that pass their checks always count.
Candidates, which may overlap, are runs of characters with a digit in them, groups of digits as in
national telephone numbers, and bank accounts written in groups. Boosted trees judge candidates by
format and context; they learn from candidates inside checked spans or after words such as
``password``, and a threshold is set for the wanted precision on rows kept aside. The trees
become a column expression, so texts are read once and never leave the JVM or their partition.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from riskloom.llm.storage import stored, table

#: Patterns of checked kinds. A match starts where its run of characters does, so each text is read
#: once; repetition is possessive, so that long runs need no stack.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
CANDIDATES = {
    "run": r"""(?:\G|(?<![^\s"'=<>(),;:]))[^\s"'=<>(),;:]*[0-9][^\s"'=<>(),;:]*""",
    "digit groups": r"(?<![0-9A-Za-z])(?:\([0-9]{2,5}\)|[0-9]{2,5})(?:[\x20./-]{1,2}[0-9]{2,5}){1,4}(?![0-9A-Za-z])",
    "account": r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20[0-9A-Z]{4}){2,7}(?:\x20[0-9A-Z]{1,3})?(?![0-9A-Za-z])",
}
OTHER = "other"
KINDS = (*PATTERNS, OTHER)
#: What makes a candidate an example of something private, beside a checked span.
SECRET_CUE = r"""(?i)(?:password|passwd|pwd|token|secret|api[_-]?key|access[_-]?key)[\s"']*[=:][\s"']*$"""
KEY_FORM = r"^(?:(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|[A-Z]{2}[0-9]{2}[0-9A-Z]{11,30})$"
#: A telephone number with its area code in brackets or after a zero.
NATIONAL_PHONE = r"^(?=(?:[^0-9]*[0-9]){7,15}$)(?:\([0-9]{2,5}\)|0[0-9]{1,4}[\x20/-])[\x20./-]?[0-9]{2,5}(?:[\x20./-][0-9]{2,5})*$"
#: Whether a candidate ``c`` is an international bank account number: its letters count from 10, and the
#: number that results from moving the first four characters to the end leaves 1 when divided by 97.
ACCOUNT = """if(c.value rlike '^[A-Z]{2}[0-9]{2}[0-9A-Z ]{11,38}$', aggregate(regexp_extract_all(
    concat(substring(replace(c.value, ' '), 5), substring(c.value, 1, 4)), '[0-9A-Z]', 0), 0,
    (rest, x) -> if(x > '9', rest * 100 + ascii(x) - 55, rest * 10 + ascii(x) - 48) % 97) = 1, false)"""
CONTEXT_CHARS = 24
SPAN = "array<struct<kind:string,start:int,end:int,value:string>>"
#: What the trees see of a candidate ``c``: its format, then its context.
FEATURES = {
    "length": "length(c.value)",
    "digits": "length(regexp_replace(c.value, '[^0-9]', ''))",
    "capitals": "length(regexp_replace(c.value, '[^A-Z]', ''))",
    "small_letters": "length(regexp_replace(c.value, '[^a-z]', ''))",
    "marks": "length(regexp_replace(c.value, '[A-Za-z0-9]', ''))",
    "changes": "regexp_count(c.value, '(?<=[0-9])(?=[A-Za-z])|(?<=[A-Za-z])(?=[0-9])')",
    "spaces": "length(regexp_replace(c.value, '[^ ]', ''))",
    "account": f"if({ACCOUNT}, 1, 0)",
    "after_cue": r"""if(c.before rlike '(?i)(pass|pwd|token|secret|key|mail|phone|tel|fax|card|iban|account)\\W*$', 1, 0)""",
    "after_version": r"""if(c.before rlike '(?i)(version|v|by|nc|sa|nd|license|page|chapter|section|no)\\W*$', 1, 0)""",
    "after_number": r"""if(c.before rlike '[0-9+][ ().-]*$', 1, 0)""",
    "in_brackets": r"""if(c.before rlike '\\($', 1, 0)""",
}


def matches(text: Column, kind: str, pattern: str) -> Column:
    """Leftmost matches that don't overlap, as (kind, start, end, value); places count code points.

    Spark returns matches without their places; what stands between them gives these.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.transform(F.split(text, pattern, -1), F.length)
    pairs = F.zip_with(found, F.slice(between, F.lit(1), F.size(found)),
                       lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))

    def add(done: Column, pair: Column) -> Column:
        start = done["at"] + pair["gap"]
        end = start + F.length(pair["value"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["value"].alias("value"))
        return F.struct(end.alias("at"), F.concat(done["spans"], F.array(span)).alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    return F.aggregate(pairs, nothing, add, lambda done: done["spans"])


def passes(span: Column) -> Column:
    """Whether a match of PATTERNS is what it looks like."""
    value = span["value"]
    digits = F.regexp_replace(value, "[^0-9]", "")
    parts = F.transform(F.split(value, r"\."), lambda part: F.ltrim(part, F.lit("0")))
    ip = F.forall(parts, lambda part: (F.length(part) < 3) | ((F.length(part) == 3) & (part <= "255")))

    def luhn(total: Column, place: Column) -> Column:
        digit = F.substring(digits, -place, F.lit(1)).cast("int")
        twice = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(place % 2 == 0, twice).otherwise(digit)

    card = F.when(F.length(digits).between(16, 19), F.aggregate(
        F.sequence(F.lit(1), F.length(digits)), F.lit(0), luhn) % 10 == 0).otherwise(F.lit(False))
    return (F.when(span["kind"] == "ip", ip).when(span["kind"] == "card", card)
            .when(span["kind"] == "phone", F.length(digits).between(8, 15)).otherwise(F.lit(True)))


def with_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``checked`` and ``candidates``, the spans found in a text; NULL texts have none.

    Columns of ``docs`` with these names are replaced.
    """
    digits, none = F.col(text).rlike("[0-9]"), F.array().cast(SPAN)
    found = {kind: F.when(F.col(text).contains("@") if kind == "email" else digits, matches(F.col(text), kind, pattern))
             .otherwise(none) for kind, pattern in PATTERNS.items()}
    checked = F.concat(*[F.filter(spans, passes) for spans in found.values()])
    proposed = F.concat(*[matches(F.col(text), OTHER, pattern) for pattern in CANDIDATES.values()])
    marked = docs.withColumns({"checked": checked, "candidates": F.when(digits, proposed).otherwise(none)})

    def look(span: Column) -> Column:
        start = F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0))
        return F.struct(span["kind"].alias("kind"), span["start"].alias("start"), span["end"].alias("end"),
                        span["value"].alias("value"),
                        F.substring(F.col(text), start + 1, span["start"] - start).alias("before"),
                        F.exists("checked", lambda known: overlap(known, span)).alias("known"))

    features = ", ".join(f"'{name}', cast({rule} as double)" for name, rule in FEATURES.items())
    return marked.withColumn("candidates", F.transform("candidates", look)).withColumn("candidates", F.expr(
        "transform(candidates, c -> named_struct('kind', c.kind, 'start', c.start, 'end', c.end, 'value', c.value, "
        f"'before', c.before, 'known', c.known, 'features', named_struct({features})))"))


def overlap(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


@dataclass
class SpanModel:
    """Boosted trees as SQL text over a candidate ``c``, and the least margin that accepts one."""

    margin: str = "0D"
    threshold: float = float("inf")

    def accepts(self) -> str:
        return "false" if self.threshold == float("inf") else f"{self.margin} >= {self.threshold!r}D"


def tree_sql(lines: list[str]) -> str:
    """One tree, as Spark ML describes it, as a conditional expression; takes its lines off the list."""
    line = lines.pop(0).strip()
    if leaf := re.fullmatch(r"Predict: (\S+)", line):
        return f"{float(leaf[1])!r}D"
    feature, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    low = tree_sql(lines)
    lines.pop(0)
    return f"if(c.features.{list(FEATURES)[int(feature)]} <= {float(limit)!r}D, {low}, {tree_sql(lines)})"


def fit_spans(docs: DataFrame, max_docs: int = 20_000, precision: float = 0.98, trees: int = 10) -> SpanModel:
    """Learn to choose among candidates from about ``max_docs`` of ``docs`` (doc_id, text), taken by hash.

    A quarter of the examples sets the threshold: the lowest margin above which at least
    ``precision`` of them are private. Without examples of both classes nothing is accepted.
    """
    total = docs.count()
    share = min(1_000_000, max_docs * 1_000_000 // max(1, total))
    sample = docs.where(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share)
    private = (F.col("c.known") | F.col("c.before").rlike(SECRET_CUE) | F.col("c.value").rlike(KEY_FORM)
               | F.col("c.value").rlike(NATIONAL_PHONE) | F.expr(ACCOUNT))
    examples = stored(with_spans(sample).select(F.explode("candidates").alias("c"))
                      .select("c", private.cast("double").alias("label"),
                              (F.pmod(F.xxhash64("c.value", "c.before"), F.lit(4)) == 0).alias("kept_aside")), "span-examples")
    train = examples.where(~F.col("kept_aside"))
    if len(train.select("label").distinct().take(2)) < 2:
        return SpanModel()
    gather = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
    fitted = GBTClassifier(maxIter=trees, maxDepth=4, stepSize=0.3, seed=7).fit(
        gather.transform(train.select("label", "c.features.*")).select("label", "features"))
    margin = " + ".join(f"{weight!r}D * {tree_sql(tree.toDebugString.splitlines()[1:])}"
                        for tree, weight in zip(fitted.trees, fitted.treeWeights))
    bins = (examples.where("kept_aside").groupBy(F.expr(f"floor(({margin}) * 20) / 20").alias("margin"))
            .agg(F.sum("label").alias("private"), F.count("*").alias("all")).orderBy(F.desc("margin")).collect())
    threshold, right, chosen = float("inf"), 0.0, 0
    for row in bins:
        right, chosen = right + row["private"], chosen + row["all"]
        if right >= precision * chosen:
            threshold = float(row["margin"])
    return SpanModel(f"({margin})", threshold)


def private_spans(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with ``spans``: checked ones, and accepted candidates that touch none of these.

    Of accepted candidates inside each other only the longest counts. Spans are ordered by kind as
    in KINDS, then by start. NULL and empty texts have none. A column ``spans`` is replaced.
    """
    accepted = F.expr(f"filter(candidates, c -> not c.known and c.end > c.start and {model.accepts()})")
    in_order = F.sort_array(F.transform(accepted, lambda c: F.struct(
        c["start"].alias("start"), (-c["end"]).alias("back"), c["value"].alias("value"))))

    def add(done: Column, c: Column) -> Column:
        span = F.struct(F.lit(OTHER).alias("kind"), c["start"].alias("start"), (-c["back"]).alias("end"), c["value"].alias("value"))
        return F.when(-c["back"] > done["at"], F.struct((-c["back"]).alias("at"), F.concat(
            done["spans"], F.array(span)).alias("spans"))).otherwise(done)

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("spans"))
    longest = F.aggregate(in_order, nothing, add, lambda done: done["spans"])
    found = with_spans(docs.select("text", F.struct("*").alias("row")))
    return found.select(*[F.col("row")[name].alias(name) for name in docs.columns if name != "spans"],
                        F.concat("checked", longest).alias("spans"))


def redact(docs: DataFrame, model: SpanModel) -> DataFrame:
    """``docs`` with each private span of ``text`` replaced by its kind, as in ``[EMAIL]``.

    Spans that overlap are replaced as one, named after the first. NULL texts stay NULL.
    """
    in_order = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"),
                                                                    s["kind"].alias("kind"))))

    def add(done: Column, span: Column) -> Column:
        gap = F.substring("text", done["at"] + 1, span["start"] - done["at"])
        new = F.concat(done["parts"], F.array(gap, F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))))
        return F.struct(F.greatest(done["at"], span["end"]).alias("at"),
                        F.when(span["start"] >= done["at"], new).otherwise(done["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    text = F.aggregate(in_order, start, add, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring("text", done["at"] + 1, F.length("text"))))
    found = private_spans(docs.select("text", F.struct("*").alias("row")), model)
    return found.select(*[F.when(F.size("spans") > 0, text).otherwise(F.col("text")).alias(name) if name == "text"
                          else F.col("row")[name].alias(name) for name in docs.columns])


def of_kind(kind: str):
    return lambda span: span["kind"] == kind


def written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's private spans: counts of checked kinds, their digest, and all spans written out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    found = private_spans(docs, fit_spans(docs)).select("doc_id", "spans")
    counts = [F.size(F.filter("spans", of_kind(kind))).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    base = F.filter("spans", lambda s: s["kind"] != OTHER)
    return found.select("doc_id", *counts, F.sha2(written(base), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))
