"""JSON acceptance rules for raw crawl lines, as native column expressions.

A raw line is accepted when it is exactly one JSON object whose fields have
the types of a video record:

* ``av_num``: a JSON integer or a string of an optional minus sign and digits,
  fitting a bigint; required.
* ``title``: a string or null (absent reads as null).
* ``tag``: an array of strings without null elements; required.
* ``time``: a string of at least ten characters; required.
* each counter: absent or null (read as 0), a JSON integer or such a digit
  string.  ``"n/a"``, ``"1.5e3"`` and ``1.5`` reject the line.

Other fields (such as a document store's ``_id``) are ignored.  Text is kept
exactly as decoded: ``\\uXXXX`` escapes and literal characters give the same
string, with no trimming, case change or normalisation.

Parsing uses Spark's variant type, which keeps the JSON type of each value,
so a quoted number and a bare number can be told apart from a number in the
wrong place.  The line is wrapped as ``[line,0]`` before parsing: text after
the object (a second object, stray characters) then makes the wrapper
invalid, which a plain parse would silently ignore.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagpulse.functions.records import COUNTERS, RECORD_FIELDS

# \z, since $ also matches before a final line break
_DIGITS = r"\A-?[0-9]+\z"


def wrap_document(value: str | Column = "value") -> Column:
    """Parse ``[line,0]`` as a variant; null when that is not valid JSON."""
    line = F.col(value) if isinstance(value, str) else value
    return F.try_parse_json(F.concat(F.lit("["), line, F.lit(",0]")))


def single_document(wrapped: Column) -> Column:
    """The line's JSON object from :func:`wrap_document`; null unless the line
    held exactly one JSON object."""
    first = F.try_variant_get(wrapped, "$[0]", "variant")
    sentinel = F.try_variant_get(wrapped, "$[1]", "bigint")
    extra = F.try_variant_get(wrapped, "$[2]", "variant")
    single = (
        (sentinel == F.lit(0))
        & extra.isNull()
        & F.schema_of_variant(first).startswith("OBJECT<")
    )
    return F.when(single, first)


def parse_document(value: str | Column = "value") -> Column:
    """The single JSON object held by a line, as a variant; null otherwise."""
    return single_document(wrap_document(value))


def _field(doc: Column, name: str) -> Column:
    # Field names such as "like" and "comment" need no quoting in a path.
    return F.try_variant_get(doc, f"$.{name}", "variant")


def _kind(v: Column) -> Column:
    """JSON type of a variant: BIGINT, STRING, VOID (JSON null), ARRAY<..>, ..."""
    return F.schema_of_variant(v)


def with_parsed_fields(df: DataFrame, value: str = "value") -> DataFrame:
    """Add the typed record fields and an ``error`` column to a line table.

    ``error`` is null for an accepted line and names the first failed rule
    otherwise; the record fields are only meaningful when it is null.

    The work is staged in three projections (parse once, pick the raw fields,
    then type them), so the JSON text is parsed a single time per line.  The
    typed record leaves through a one-row generator (``inline``): a filter on
    ``error`` or on a record field then stays above it, where the optimizer
    would otherwise push it down through the projections and expand it back
    into hundreds of copies of the parse.
    """
    fields = ("av_num", "title", "tag", "time", *COUNTERS)
    keep = [c for c in df.columns]
    staged = df.withColumn("_wrapped", wrap_document(value))
    staged = staged.withColumn("_doc", single_document(F.col("_wrapped")))
    staged = staged.select(
        *keep,
        F.col("_doc").isNull().alias("_bad_doc"),
        *[_field(F.col("_doc"), f).alias("_v_" + f) for f in fields],
    )
    staged = staged.select(
        *keep,
        "_bad_doc",
        *[F.col("_v_" + f) for f in fields],
        *[_kind(F.col("_v_" + f)).alias("_k_" + f) for f in fields],
    )

    def kind(f):
        return F.col("_k_" + f)

    def raw(f):
        return F.col("_v_" + f)

    def integer(f):
        text = F.try_variant_get(raw(f), "$", "string")
        return F.when(kind(f) == "BIGINT", F.try_variant_get(raw(f), "$", "bigint")).when(
            (kind(f) == "STRING") & text.rlike(_DIGITS), text.try_cast("bigint")
        )

    av_num = integer("av_num")
    title_ok = raw("title").isNull() | (kind("title").isin("STRING", "VOID"))
    title_val = F.when(kind("title") == "STRING", F.try_variant_get(raw("title"), "$", "string"))
    tag_arr = F.when(
        kind("tag").isin("ARRAY<STRING>", "ARRAY<VOID>"),
        F.try_variant_get(raw("tag"), "$", "array<string>"),
    )
    time_val = F.when(kind("time") == "STRING", F.try_variant_get(raw("time"), "$", "string"))

    typed = staged.select(
        *keep,
        F.inline(
            F.array(
                F.struct(
                    F.col("_bad_doc"),
                    av_num.alias("av_num"),
                    title_ok.alias("_title_ok"),
                    title_val.alias("title"),
                    *[
                        F.when(raw(c).isNull() | (kind(c) == "VOID"), F.lit(0).cast("bigint"))
                        .otherwise(integer(c))
                        .alias(c)
                        for c in COUNTERS
                    ],
                    time_val.alias("time"),
                    tag_arr.alias("tag"),
                )
            )
        ),
    )

    error = F.when(F.col("_bad_doc"), F.lit("not one JSON object"))
    error = error.when(F.col("av_num").isNull(), F.lit("av_num missing or not an integer"))
    error = error.when(~F.col("_title_ok"), F.lit("title not a string"))
    tag_ok = F.col("tag").isNotNull() & F.forall("tag", lambda x: x.isNotNull())
    error = error.when(~F.coalesce(tag_ok, F.lit(False)), F.lit("tag not an array of strings"))
    time_ok = F.col("time").isNotNull() & (F.char_length("time") >= 10)
    error = error.when(~F.coalesce(time_ok, F.lit(False)), F.lit("time missing or shorter than 10"))
    for c in COUNTERS:
        error = error.when(F.col(c).isNull(), F.lit(f"{c} not an integer"))
    return typed.select(*keep, *RECORD_FIELDS, error.alias("error"))


def to_json_line(prefix: str = "") -> Column:
    """One record as a JSON object with exactly the eleven fields.

    Numbers are written bare, ``tag`` as an array and a null title as null.
    """
    cols = [F.col(prefix + f).alias(f) for f in RECORD_FIELDS]
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


__all__ = ["parse_document", "with_parsed_fields", "to_json_line"]
