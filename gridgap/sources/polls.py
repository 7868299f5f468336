"""Change-token polls of the station feed.

A poll is usable when it returned HTTP 200 and a JSON object whose member
last_updated is a string; that string is the feed's change token.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def poll_token(body: Column) -> Column:
    """The last_updated string of a JSON object body, else NULL."""
    doc = F.try_parse_json(body)
    member = F.try_variant_get(doc, "$.last_updated", "variant")
    is_object = F.coalesce(F.schema_of_variant(doc).startswith("OBJECT"), F.lit(False))
    is_string = F.coalesce(F.schema_of_variant(member) == "STRING", F.lit(False))
    return F.when(is_object & is_string, F.try_variant_get(doc, "$.last_updated", "string"))


def parse_polls(polls: DataFrame) -> DataFrame:
    """Polls with their token (NULL when unusable) and a usable flag."""
    token = F.when(F.col("http_status") == 200, poll_token(F.col("body")))
    return polls.select(
        "poll_id", "polled_at", "http_status", token.alias("token")
    ).withColumn("usable", F.col("token").isNotNull())
