"""Merging tags that are written in several ways."""

from __future__ import annotations

import re
import unicodedata
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

# Characters that Unicode counts as white space.
WHITE_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")


@lru_cache(maxsize=100_000)
def spelling_form(tag: str) -> str:
    """What all spellings of a tag have in common: compatible characters,
    letter case and white space no longer differ."""
    while True:
        form = WHITE_SPACE.sub(" ", unicodedata.normalize("NFKC", tag).casefold()).strip(" ")
        if form == tag:
            return form
        tag = form


@F.pandas_udf(ArrayType(StringType()))
def spelling_forms(tags: pd.Series) -> pd.Series:
    """The form of each tag of a list."""
    return tags.map(lambda own: [spelling_form(tag) for tag in own])


def tag_spellings(latest: DataFrame) -> DataFrame:
    """``(tag, videos, merged_tag, merged_videos, merged_view)`` for each exact
    spelling among the latest records ``(tag, view)``.

    ``merged_tag`` is the spelling of the same form that most videos use, ties
    going to the smallest.  ``merged_videos`` and ``merged_view`` count each
    video with any of the spellings once.  ``latest`` is read twice.
    """
    forms = latest.select("view", F.array_distinct("tag").alias("tags")).withColumn("forms", spelling_forms("tags"))
    spellings = (
        forms.select(F.inline(F.arrays_zip("tags", "forms")))
        .groupBy(F.col("forms").alias("form"), F.col("tags").alias("tag"))
        .agg(F.count(F.lit(1)).alias("videos"))
    )
    merged = (
        forms.select("view", F.explode(F.array_distinct("forms")).alias("form"))
        .groupBy("form")
        .agg(F.count(F.lit(1)).alias("merged_videos"), F.sum(F.col("view").cast("decimal(38,0)")).alias("merged_view"))
    )
    usual = spellings.groupBy("form").agg(F.min_by("tag", F.struct(-F.col("videos"), F.col("tag"))).alias("merged_tag"))
    return (
        spellings.join(usual, "form")
        .join(merged, "form")
        .select("tag", "videos", "merged_tag", "merged_videos", "merged_view")
    )
