"""Resolving "not modified" captures of a crawl to the full response they stand for."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stallrisk.functions.ranking import running_total_by_bucket
from stallrisk.llm.urls import plain_url

#: Headers that a 304 answer may update; all others stay as the full response had them.
UPDATABLE = ("cache-control", "content-location", "date", "etag", "expires", "vary")


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row for each revisit: record_id, url, captured_at, ``refers_to``, ``outcome``,
    the merged ``headers`` and the ``payload_digest`` of the response.

    ``records`` has record_id, url, captured_at, kind ('response' or 'revisit'), etag,
    last_modified, headers (a map with lower-case names) and payload_digest. A revisit
    belongs to the latest response of the same page that was captured before it. The
    outcome is 'resolved' if their validators agree: the entity tags if both have one, else
    the modification times. Otherwise it is 'changed', or 'unverified' where neither can be
    compared, and 'missing' without an earlier response; then headers and digest are null.

    The search keeps the latest response of each page and day, so that a page with most of
    the captures is spread over its days. Revisits without a URL or time are 'missing'.
    Missing headers count as none. Of responses at one instant the largest record_id counts; repeated rows are all resolved.
    """
    response = F.when(F.col("kind") == "response", F.struct(
        "captured_at", "record_id", "etag", "last_modified", "payload_digest",
        F.array_sort(F.map_entries("headers")).alias("headers")))
    rows = (records.withColumn("page", plain_url(F.col("url"))).withColumn("response", response)
            .withColumn("day", F.to_date("captured_at"))
            .withColumn("turn", (F.col("kind") == "response").cast("int")))
    usable = F.col("page").isNotNull() & F.col("captured_at").isNotNull()
    # At one instant revisits come first, as a response must be earlier than they are.
    found = running_total_by_bucket(rows.where(usable), ["page"], "day", ["captured_at", "turn", "record_id"],
                                    F.col("response"), "earlier", how="max", bounded_buckets=False)
    lost = rows.where(~usable).withColumn("earlier", F.lit(None).cast(found.schema["earlier"].dataType))
    both_tags = F.col("etag").isNotNull() & F.col("earlier.etag").isNotNull()
    both_times = F.col("last_modified").isNotNull() & F.col("earlier.last_modified").isNotNull()
    strong = lambda tag: F.regexp_replace(tag, "^W/", "")
    same = F.when(both_tags, strong(F.col("etag")) == strong(F.col("earlier.etag"))).when(
        both_times, F.col("last_modified") == F.col("earlier.last_modified"))
    outcome = (F.when(F.col("earlier").isNull(), "missing").when(same.isNull(), "unverified")
               .when(same, "resolved").otherwise("changed"))
    none = F.map_from_arrays(F.array(), F.array()).cast("map<string,string>")
    kept = F.coalesce(F.map_from_entries("earlier.headers"), none)
    fresh = F.map_filter(F.coalesce("headers", none), lambda name, _: name.isin(*UPDATABLE))
    merged = F.map_concat(F.map_filter(kept, lambda name, _: ~F.array_contains(F.map_keys(fresh), name)), fresh)
    resolved = F.col("outcome") == "resolved"
    return (found.select(*lost.columns).union(lost).where("kind = 'revisit'").withColumn("outcome", outcome)
            .select("record_id", "url", "captured_at", F.col("earlier.record_id").alias("refers_to"), "outcome",
                    F.when(resolved, merged).alias("headers"),
                    F.when(resolved, F.col("earlier.payload_digest")).alias("payload_digest")))
