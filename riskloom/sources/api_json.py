"""Raw users/posts API responses to one row per JSON object.

Bodies are parsed once on the executors with ``try_parse_json`` (Spark's VARIANT type), which
keeps the difference between a missing key and an explicit JSON ``null`` and decodes ``\\uXXXX``
escapes. Nothing is inferred: every field is read with an explicit type.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK_STATUS = 200
_END_MARK = "end of body"


def _objects(body: str | Column = "body") -> Column:
    """The body as an array of variants; NULL unless it is one valid JSON array and nothing else.

    The parser stops at the end of the first value. The body is therefore read as the first of two
    elements: text after its array breaks the outer one or moves the end mark.
    """
    b = F.col(body) if isinstance(body, str) else body
    both = F.try_parse_json(F.concat(F.lit("["), b, F.lit(f',"{_END_MARK}"]')))
    whole = ((F.size(F.try_variant_get(both, "$", "array<variant>")) == 2)
             & (F.try_variant_get(both, "$[1]", "string") == _END_MARK))
    return F.when(whole, F.try_variant_get(both, "$[0]", "array<variant>"))


def _is_object(element: Column) -> Column:
    return F.schema_of_variant(element).startswith("OBJECT")


def classify_bodies(responses: DataFrame) -> DataFrame:
    """Adds ``body_state`` (empty / parsed / broken), ``_arr`` and ``objects``.

    ``parsed`` means a valid JSON array whose elements are all objects; ``empty`` is a NULL or
    empty body; anything else is ``broken``.
    """
    arr = F.col("_arr")
    all_objects = F.forall(arr, _is_object)
    state = (F.when(F.col("body").isNull() | (F.col("body") == ""), F.lit("empty"))
             .when(arr.isNotNull() & all_objects, F.lit("parsed"))
             .otherwise(F.lit("broken")))
    return responses.withColumn("_arr", _objects("body")).withColumn("body_state", state).withColumn(
        "objects", F.when(F.col("body_state") == "parsed", F.size("_arr")).otherwise(F.lit(0)))


def response_health(responses: DataFrame) -> DataFrame:
    """Per endpoint and status: responses, empty bodies, parsed ones (any valid JSON array), broken ones, and objects."""
    c = responses.withColumn("_arr", _objects("body"))
    empty, parsed = F.col("body").isNull() | (F.col("body") == ""), F.col("_arr").isNotNull()
    return c.groupBy("endpoint", "status_code").agg(
        F.count(F.lit(1)).alias("responses"), F.count_if(empty).alias("empty"), F.count_if(parsed).alias("parsed"),
        F.count_if(~empty & ~parsed).alias("broken"),
        F.sum(F.coalesce(F.size(F.filter("_arr", _is_object)), F.lit(0)).cast("long")).alias("objects"))


def quarantined(responses: DataFrame) -> DataFrame:
    """Successful responses whose non-empty body is not a JSON array of objects."""
    c = classify_bodies(responses.where(F.col("status_code") == OK_STATUS))
    return c.where(F.col("body_state") == "broken").select(
        "response_id", "endpoint", "fetched_at", F.lit("unparsable_body").alias("reason"))


def skipped_responses(responses: DataFrame) -> DataFrame:
    """Every response that yields no records, with the reason (bad status, empty, unparsable)."""
    c = classify_bodies(responses)
    reason = (F.when(F.col("status_code") != OK_STATUS, F.concat(F.lit("status_"), F.col("status_code").cast("string")))
              .when(F.col("body_state") == "empty", F.lit("empty_body"))
              .when(F.col("body_state") == "broken", F.lit("unparsable_body")))
    return c.select("response_id", "endpoint", reason.alias("reason")).where(F.col("reason").isNotNull())


def api_objects(responses: DataFrame, endpoint: str | None = None) -> DataFrame:
    """One row per object of a parsed 200 body: response_id, endpoint, fetched_at, position, obj.

    With ``endpoint`` only that endpoint's bodies are parsed (the filter reaches the scan).
    """
    ok = responses.where(F.col("status_code") == OK_STATUS)
    if endpoint is not None:
        ok = ok.where(F.col("endpoint") == endpoint)
    c = classify_bodies(ok)
    c = c.where(F.col("body_state") == "parsed")
    return c.select("response_id", "endpoint", "fetched_at",
                    F.posexplode("_arr").alias("position", "obj"))


def object_records(objects: DataFrame) -> DataFrame:
    """``obj_id`` and ``owner_id`` (posts' userId; NULL for users or a missing/null userId)."""
    return objects.select(
        "response_id", "endpoint", F.col("position").cast("int").alias("position"),
        F.try_variant_get("obj", "$.id", "bigint").alias("obj_id"),
        F.when(F.col("endpoint") == "/posts", F.try_variant_get("obj", "$.userId", "bigint"))
        .alias("owner_id"))


def _text_field(obj: Column, key: str, missing_default: str | None) -> Column:
    v = F.try_variant_get(obj, f"$.{key}", "variant")
    value = F.try_variant_get(obj, f"$.{key}", "string")
    if missing_default is None:
        return value
    return F.when(v.isNull(), F.lit(missing_default)).otherwise(value)


def user_fields(objects: DataFrame) -> DataFrame:
    """Typed user columns of '/users' objects, with their order key (fetched_at, response_id, position).

    ``username`` / ``email`` default to 'unknown' when the key is missing and stay NULL when null.
    ``company_state`` is missing / null / present; ``company`` is company.name, 'Unknown' when
    company or its name key is missing, NULL when company is an explicit null.
    """
    o = F.col("obj")
    comp = F.try_variant_get(o, "$.company", "variant")
    comp_name_v = F.try_variant_get(o, "$.company.name", "variant")
    state = (F.when(comp.isNull(), F.lit("missing"))
             .when(F.is_variant_null(comp), F.lit("null"))
             .otherwise(F.lit("present")))
    company = (F.when(state == "null", F.lit(None).cast("string"))
               .when((state == "missing") | comp_name_v.isNull(), F.lit("Unknown"))
               .otherwise(F.try_variant_get(o, "$.company.name", "string")))
    users = objects.where(F.col("endpoint") == "/users")
    return users.select(
        F.try_variant_get(o, "$.id", "bigint").alias("id"),
        F.struct("fetched_at", "response_id", "position").alias("order_key"),
        F.try_variant_get(o, "$.name", "string").alias("name"),
        _text_field(o, "username", "unknown").alias("username"),
        _text_field(o, "email", "unknown").alias("email"),
        state.alias("company_state"), company.alias("company")).where(F.col("id").isNotNull())


def earliest_users(fields: DataFrame) -> DataFrame:
    """Per user id the fields of its earliest object (``min_by``)."""
    cols = [c for c in fields.columns if c not in ("id", "order_key")]
    g = fields.groupBy("id").agg(F.min_by(F.struct(*cols), F.col("order_key")).alias("_u"),
                                 F.min("order_key").alias("order_key"))
    return g.select("id", "order_key", *[F.col(f"_u.{c}").alias(c) for c in cols])


def post_counts(objects: DataFrame) -> DataFrame:
    """Distinct post ids per owner id; a missing or null owner is one NULL group."""
    posts = objects.where(F.col("endpoint") == "/posts").select(
        F.try_variant_get("obj", "$.userId", "bigint").alias("owner_id"),
        F.try_variant_get("obj", "$.id", "bigint").alias("post_id"))
    return posts.groupBy("owner_id").agg(F.count_distinct("post_id").alias("posts"))


def distinct_posts(objects: DataFrame) -> DataFrame:
    posts = objects.where(F.col("endpoint") == "/posts").select(
        F.try_variant_get("obj", "$.id", "bigint").alias("post_id"))
    return posts.where(F.col("post_id").isNotNull()).distinct()
