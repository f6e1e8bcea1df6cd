"""Validate, explode and score JSON scoring requests.

Request bodies are parsed once into Spark's ``VARIANT`` type, which keeps what
``from_json`` would merge into NULL: an absent key, a JSON null, a boolean, a string
and a number stay distinguishable. Every rule below is a built-in expression over the
variant (``schema_of_variant``, ``variant_get``, ``json_object_keys``), so validation
and scoring run in the JVM with no per-row Python, on a table or a stream alike. One
bad instance never fails its request: each yields a row with its error.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalspark.functions.columns import confidence, decision_label, logistic
from vitalspark.operators.registry import RegisteredModel

_NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _path(key: str) -> str:
    return "$['" + key.replace("\\", "\\\\").replace("'", "\\'") + "']"


#: Follows a body while it is parsed, so that text after its first value is noticed.
_END = "end of body 7d1f4c52"
#: 400 digits are beyond any double, and beyond its precision after a point. Numbers with an
#: exponent, which could bring the value back into range, are scaled instead.
_LONG_DIGITS = r"([0-9]{400})[0-9]++(?!(?:[.][0-9]*+)?[eE])"


#: A number with an exponent, as JSON writes it without its sign.
_SCIENTIFIC = r"^(0|[1-9][0-9]*)([.][0-9]+)?[eE][+-]?[0-9]+$"


def _scaled(number: Column) -> Column:
    """A number with an exponent as its first 400 digits after the point, with the exponent that fits."""
    whole, part, exponent = (
        F.regexp_extract(number, p, 1) for p in ("^([0-9]+)", "[.]([0-9]+)", "[eE]([+-]?[0-9]+)$")
    )
    digits = F.regexp_replace(F.concat(whole, part), "^0+", "")
    zeros = F.length(whole) + F.length(part) - F.length(digits)
    # an exponent beyond a long is as good as one that is far out of range
    power = F.coalesce(exponent.try_cast("bigint"), F.when(exponent.startswith("-"), -(10**9)).otherwise(10**9)) + F.length(whole) - zeros
    power = F.greatest(F.lit(-99_999), F.least(F.lit(99_999), power))
    return F.when(digits == "", F.lit("0")).otherwise(F.concat(F.lit("0."), F.substring(digits, 1, 400), F.lit("e"), power.cast("string")))


def _scale_numbers(text: Column) -> Column:
    """JSON text outside strings, with its very long numbers that have an exponent shortened."""
    tokens = F.regexp_extract_all(text, F.lit(r"([0-9][0-9.]*(?:[eE][+-]?[0-9]+)?|[^0-9]+)"), F.lit(1))
    short = F.transform(tokens, lambda t: F.when((F.length(t) > 400) & t.rlike(_SCIENTIFIC), _scaled(t)).otherwise(t))
    return F.array_join(short, "")


def _shorten_numbers(body: Column) -> Column:
    """``body`` with long runs of digits cut in its numbers, not in its strings and keys.

    Escaped backslashes and quotes are first written as code points, which mean the same, so
    every quote left begins or ends a string.
    """
    plain = F.replace(F.replace(body, F.lit("\\\\"), F.lit("\\u005c")), F.lit('\\"'), F.lit("\\u0022"))
    parts = F.transform(
        F.split(plain, '"'), lambda t, i: F.when(i % 2 == 0, F.regexp_replace(_scale_numbers(t), _LONG_DIGITS, "$1")).otherwise(t)
    )
    return F.when(body.rlike("[0-9]{400}"), F.array_join(parts, '"')).otherwise(body)


def parse(body: Column) -> Column:
    """Parse JSON text into a variant; text that is not exactly one value gives NULL.

    The parser stops after the first value, so the body is read as the first element of
    an array that must hold nothing else but the end mark. It also refuses numbers of more
    than 1,000 digits, so longer runs of digits are cut where that leaves the value as a double.
    """
    read = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), _shorten_numbers(body), F.lit(f',"{_END}"]'))), "$", "array<variant>")
    whole = F.transform(
        F.array(read),
        lambda v: F.when((F.size(v) == 2) & (F.try_variant_get(F.get(v, F.lit(1)), "$", "string") == _END), F.get(v, F.lit(0))),
    )
    return F.get(whole, F.lit(0))


def parsed_bodies(requests: DataFrame, body: str) -> DataFrame:
    """``request_id`` and the parsed body ``_v``. Of a repeated key the last value counts,
    which the session is set to allow."""
    requests.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return requests.select("request_id", parse(F.col(body)).alias("_v"))


def kind_of(v: Column, schema: Column) -> Column:
    """``null``, ``boolean``, ``number``, ``string``, ``array`` or ``object`` of a
    parsed variant, given its ``schema_of_variant`` (NULL when the text did not
    parse)."""
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(schema == "VOID", F.lit("null"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("number"))
    )


def json_kind(v: Column) -> Column:
    """The kind of a parsed variant (see ``kind_of``)."""
    return kind_of(v, F.schema_of_variant(v))


def _keys(v: Column) -> Column:
    return F.json_object_keys(F.to_json(v))


def _array(v: Column, path: str = "$") -> Column:
    """The elements at ``path`` when it holds an array, else NULL."""
    return F.try_variant_get(v, path, "array<variant>")


def _is_empty(v: Column, kind: Column, keys: Column) -> Column:
    """Unparseable text or a falsy value: null, false, 0, "", {} or []."""
    return (
        v.isNull()
        | (kind == "null")
        | ((kind == "boolean") & ~F.variant_get(v, "$", "boolean"))
        | ((kind == "number") & (F.try_variant_get(v, "$", "double") == 0))
        | ((kind == "string") & (F.variant_get(v, "$", "string") == ""))
        | ((kind == "object") & (F.size(keys) == 0))
        | ((kind == "array") & (F.size(_array(v)) == 0))
    )


def _field(v: Column, key: str) -> Column:
    return F.variant_get(v, _path(key), "variant")


def _number(field: Column, kind: Column) -> Column:
    """A field read as a double: numbers, true/false as 1/0, numeric strings."""
    text = F.regexp_replace(F.variant_get(field, "$", "string"), r"^\s+|\s+$", "")
    return (
        F.when(kind == "number", F.try_variant_get(field, "$", "double"))
        .when(kind == "boolean", F.variant_get(field, "$", "boolean").cast("double"))
        .when((kind == "string") & text.rlike(_NUMBER), text.try_cast("double"))
    )


def describe(df: DataFrame, v: str, fields: Sequence[str] = ()) -> DataFrame:
    """``df`` with the parts of variant column ``v`` that the rules read.

    Added columns: ``_kind``, ``_keys``, ``_class`` (``empty``, ``not_object`` or
    ``object``) and, per field ``i``, ``_f{i}`` (the value), ``_fk{i}`` (its kind) and
    ``_x{i}`` (its value as a number). Each part is its own column, computed once per
    row in successive projections; the rules then combine plain columns instead of
    re-deriving the same variant functions in every branch.
    """
    col = F.col(v)
    fields = list(fields)
    step = df.select(
        "*",
        F.schema_of_variant(col).alias("_schema"),
        _keys(col).alias("_keys"),
        *[_field(col, f).alias(f"_f{i}") for i, f in enumerate(fields)],
    )
    step = step.select(
        "*",
        kind_of(col, F.col("_schema")).alias("_kind"),
        *[F.schema_of_variant(F.col(f"_f{i}")).alias(f"_fs{i}") for i in range(len(fields))],
    )
    step = step.select(
        "*",
        _is_empty(col, F.col("_kind"), F.col("_keys")).alias("_empty"),
        *[kind_of(F.col(f"_f{i}"), F.col(f"_fs{i}")).alias(f"_fk{i}") for i in range(len(fields))],
    )
    step = step.select(
        "*",
        F.when(F.col("_empty"), F.lit("empty"))
        .when(F.col("_kind") != "object", F.lit("not_object"))
        .otherwise(F.lit("object"))
        .alias("_class"),
        *[_number(F.col(f"_f{i}"), F.col(f"_fk{i}")).alias(f"_x{i}") for i in range(len(fields))],
    )
    return step.drop("_schema", "_empty", *[f"_fs{i}" for i in range(len(fields))])


def _required(features: Sequence[str]) -> Column:
    return F.array(*[F.lit(f) for f in features]) if features else F.array().cast("array<string>")


def strict_error(features: Sequence[str]) -> Column:
    """First failure of the strict check over ``describe``'s columns, or NULL.

    1. ``empty``; 2. ``not_object``; 3. ``missing:A,B`` (all absent keys, sorted);
    4. per feature in order, ``null:F`` or ``non_numeric:F`` (a string, array or
    object). Booleans count as numbers; numeric strings do not.
    """
    missing = F.array_sort(F.array_except(_required(features), F.col("_keys")))
    per_feature = F.lit(None).cast("string")
    for i, f in reversed(list(enumerate(features))):
        kind = F.col(f"_fk{i}")
        per_feature = (
            F.when(kind == "null", F.lit(f"null:{f}"))
            .when(kind.isin("string", "array", "object"), F.lit(f"non_numeric:{f}"))
            .otherwise(per_feature)
        )
    cls = F.col("_class")
    return (
        F.when(cls == "empty", F.lit("empty"))
        .when(cls == "not_object", F.lit("not_object"))
        .when(F.size(missing) > 0, F.concat(F.lit("missing:"), F.array_join(missing, ",")))
        .otherwise(per_feature)
    )


def extra_keys(features: Sequence[str]) -> Column:
    """Keys other than the features, sorted; NULL for empty and non-object bodies."""
    return F.when(
        F.col("_class") == "object", F.array_sort(F.array_except(F.col("_keys"), _required(features)))
    )


def validate_strict(requests: DataFrame, features: Sequence[str], body: str = "body") -> DataFrame:
    """``valid``, ``error`` and ``extra_keys`` of every stored request body."""
    parsed = parsed_bodies(requests, body)
    described = describe(parsed, "_v", features)
    judged = described.select("request_id", strict_error(features).alias("error"), extra_keys(features).alias("extra_keys"))
    return judged.select("request_id", F.col("error").isNull().alias("valid"), "error", "extra_keys")


def typed_violations(fields: Sequence[str]) -> Column:
    """Every violation of the typed check over ``describe``'s columns, in field order.

    Empty and non-object bodies give ``body:empty`` or ``body:not_object`` alone; for
    an object each field gives ``F:missing``, ``F:not_number`` (null, array, object
    or a non-numeric string) or ``F:negative``.
    """
    items = []
    for i, f in enumerate(fields):
        num = F.col(f"_x{i}")
        items.append(
            F.when(~F.array_contains(F.col("_keys"), f), F.lit(f"{f}:missing"))
            .when(num.isNull(), F.lit(f"{f}:not_number"))
            .when(num < 0, F.lit(f"{f}:negative"))
        )
    per_field = F.filter(F.array(*items), lambda x: x.isNotNull())
    cls = F.col("_class")
    return (
        F.when(cls == "empty", F.array(F.lit("body:empty")))
        .when(cls == "not_object", F.array(F.lit("body:not_object")))
        .otherwise(per_field)
    )


def validate_typed(requests: DataFrame, fields: Sequence[str], body: str = "body") -> DataFrame:
    """``valid`` and the list of ``violations`` of every stored request body."""
    parsed = parsed_bodies(requests, body)
    judged = describe(parsed, "_v", fields).select("request_id", typed_violations(fields).alias("violations"))
    return judged.select("request_id", (F.size("violations") == 0).alias("valid"), "violations")


def _envelope(parsed: DataFrame, cap: int) -> DataFrame:
    """``parsed`` (with variant ``_v``) plus ``_kind``, ``_has_instances``, ``_items``
    (the instances when they form an array) and ``_env`` (the envelope error, NULL
    when the body holds 1 to ``cap`` instances)."""
    v = F.col("_v")
    step = parsed.select(
        "*",
        F.schema_of_variant(v).alias("_schema"),
        F.array_contains(_keys(v), "instances").alias("_has_instances"),
        _array(v, "$.instances").alias("_items"),
    )
    step = step.select("*", kind_of(v, F.col("_schema")).alias("_kind")).drop("_schema")
    n = F.size("_items")
    env = (
        F.when(v.isNull() | (F.col("_kind") != "object"), F.lit("not_object"))
        .when(~F.col("_has_instances"), F.lit("no_instances"))
        .when(F.col("_items").isNull(), F.lit("not_list"))
        .when(n == 0, F.lit("empty"))
        .when(n > cap, F.lit("too_many"))
    )
    return step.select("*", env.alias("_env"))


def explode_instances(requests: DataFrame, cap: int = 1000, body: str = "body") -> DataFrame:
    """Each request read as a batch: one row per instance (index from 0, JSON text),
    or one row with the envelope error.

    Each body is parsed once; one generator emits either its instances or its error
    row, so the table is read in a single pass.
    """
    parsed = parsed_bodies(requests, body)
    env = _envelope(parsed, cap)
    no_text = F.lit(None).cast("string")
    rows = F.when(
        F.col("_env").isNull(),
        F.transform(
            "_items",
            lambda x, i: F.struct(i.cast("int").alias("instance_index"), F.to_json(x).alias("instance"), no_text.alias("error")),
        ),
    ).otherwise(
        F.array(
            F.struct(
                F.lit(None).cast("int").alias("instance_index"), no_text.alias("instance"), F.col("_env").alias("error")
            )
        )
    )
    return env.select("request_id", F.inline(rows))


def request_instances(requests: DataFrame, cap: int = 1000, body: str = "body") -> DataFrame:
    """Instances to score: an object with ``instances`` is a batch (envelope errors
    give one row with a NULL index); any other body is one instance with index 0.

    Columns: ``request_id``, ``instance_index``, ``_inst`` (variant) and ``envelope``
    (the envelope error, if any). Each body is parsed once and one generator emits
    its rows.
    """
    parsed = parsed_bodies(requests, body)
    env = _envelope(parsed, cap)
    is_batch = (F.col("_kind") == "object") & F.col("_has_instances")
    no_error = F.lit(None).cast("string")

    def row(index: Column, inst: Column, envelope: Column) -> Column:
        return F.struct(index.cast("int").alias("instance_index"), inst.alias("_inst"), envelope.alias("envelope"))

    rows = (
        F.when(is_batch & F.col("_env").isNull(), F.transform("_items", lambda x, i: row(i, x, no_error)))
        .when(is_batch, F.array(row(F.lit(None), F.lit(None).cast("variant"), F.col("_env"))))
        .otherwise(F.array(row(F.lit(0), F.col("_v"), no_error)))
    )
    return env.select("request_id", F.inline(rows))


def score_instances(instances: DataFrame, model: RegisteredModel) -> DataFrame:
    """Score valid instances with the model; invalid ones keep their error.

    ``score`` is ``1 / (1 + exp(-z))`` with booleans as 1 and 0 and extra keys
    ignored; ``prediction`` is diabetes from 0.5 up; score and confidence are rounded
    to 4 decimals. The error and the probability are computed once per instance and
    the outputs read them as columns.
    """
    model.require_coefficients()
    feats = list(model.feature_names)
    described = describe(instances, "_inst", feats)
    z = F.lit(float(model.intercept))
    for i, w in enumerate(model.coefficients):
        z = z + F.lit(float(w)) * F.col(f"_x{i}")
    judged = described.select(
        "request_id",
        "instance_index",
        F.coalesce(F.col("envelope"), strict_error(feats)).alias("error"),
        logistic(z).alias("_p"),
    )
    ok = F.col("error").isNull()
    p = F.col("_p")
    return judged.select(
        "request_id",
        "instance_index",
        F.when(ok, F.round(p, 4)).alias("score"),
        F.when(ok, decision_label(p)).alias("prediction"),
        F.when(ok, confidence(p)).alias("confidence"),
        "error",
        F.lit(model.version_number).cast("bigint").alias("model_version"),
    )


def request_summary(scored: DataFrame) -> DataFrame:
    """Per request: instances, scored, errors, diabetic share, mean score and
    confidence (the last three NULL when nothing was scored)."""
    ok = F.col("error").isNull()
    n_scored = F.count_if(ok)
    n_diab = F.count_if(ok & (F.col("prediction") == "diabetes"))
    return scored.groupBy("request_id").agg(
        F.count("instance_index").alias("n_instances"),
        n_scored.alias("n_scored"),
        F.count_if(~ok).alias("n_errors"),
        n_diab.alias("n_diabetes"),
        F.try_divide(n_diab, n_scored).alias("share_diabetes"),
        F.avg(F.when(ok, F.col("score"))).alias("mean_score"),
        F.avg(F.when(ok, F.col("confidence"))).alias("mean_confidence"),
    )


def read_records(requests: DataFrame, body: str = "body") -> DataFrame:
    """One record per JSON object of each body: an array gives one per element (none
    when empty), any other value one record with index 0, and text that does not
    parse one row with ``parse_error`` true. One generator emits each body's rows."""
    parsed = parsed_bodies(requests, body)
    staged = parsed.select("request_id", "_v", _array(F.col("_v")).alias("_items"))

    def row(index: Column, record: Column, failed: bool) -> Column:
        return F.struct(
            index.cast("int").alias("record_index"), record.alias("record"), F.lit(failed).alias("parse_error")
        )

    rows = (
        F.when(F.col("_v").isNull(), F.array(row(F.lit(None), F.lit(None).cast("string"), True)))
        .when(F.col("_items").isNotNull(), F.transform("_items", lambda x, i: row(i, F.to_json(x), False)))
        .otherwise(F.array(row(F.lit(0), F.to_json(F.col("_v")), False)))
    )
    return staged.select("request_id", F.inline(rows))


__all__ = [
    "describe",
    "explode_instances",
    "parse",
    "read_records",
    "request_instances",
    "request_summary",
    "score_instances",
    "strict_error",
    "typed_violations",
    "validate_strict",
    "validate_typed",
]
