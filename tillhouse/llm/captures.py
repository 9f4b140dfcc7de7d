"""Assemble web archive (WARC) records into one nested row per capture.

A capture's records may be spread across files. They are joined on their WARC-Concurrent-To identifiers, which point
from request to response or from response to request, depending on the crawler.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup
from tillhouse.runtime import stage

# Record types that contain or reference the captured content.
_RESPONSE_TYPES = ("response", "revisit", "resource")


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture with `capture_id`, `request`, `response`, `metadata` (an array) and `original`.

    The input requires `record_id`, `record_type`, `concurrent_to` and `refers_to`. All columns are nested and therefore
    shuffled, so summarize payloads first if only derived values are needed. `original` is the capture that a revisit
    refers to, or null if that capture is missing.

    A request is grouped with the response that it references or that references it. Metadata is grouped with the
    response it is linked to, directly or through the request. The smallest id breaks ties, both between responses and
    between requests for one response. A request or metadata record without a response forms its own capture. Records
    are deduplicated by id. Records with a null id or of other types, such as warcinfo, are dropped.
    """
    is_response = F.col("record_type").isin(*_RESPONSE_TYPES)
    is_eligible = F.col("record_id").isNotNull() & (
        is_response | F.col("record_type").isin("request", "metadata")
    )
    records = stage(records.filter(is_eligible).dropDuplicates(["record_id"]))
    nested = records.select(
        F.col("record_id").alias("id"), "record_type", F.struct("*").alias("record")
    )

    def collect_sorted_records(condition: Column) -> Column:
        matches = F.collect_list(F.when(condition, F.col("record")))
        return F.array_sort(
            matches, lambda a, b: F.when(a.record_id < b.record_id, -1).otherwise(1)
        )

    captures = stage(
        nested.join(_resolve_owners(records), "id", "left")
        .groupBy(F.coalesce("owner", "id").alias("capture_id"))
        .agg(
            F.get(collect_sorted_records(F.col("record_type") == "request"), 0).alias(
                "request"
            ),
            F.get(collect_sorted_records(is_response), 0).alias("response"),
            collect_sorted_records(F.col("record_type") == "metadata").alias(
                "metadata"
            ),
        )
    )

    # The join key can be skewed: a large fraction of all captures may revisit the same response.
    revisit_counts = (
        records.filter("record_type = 'revisit'")
        .groupBy(F.col("refers_to").alias("id"))
        .count()
    )
    originals = stage(
        captures.selectExpr("capture_id AS id", "struct(*) AS original").join(
            revisit_counts, "id"
        )
    )
    # Give non-revisits distinct join keys that match nothing. Null keys would all land in one partition.
    original_id = F.when(
        F.col("response.record_type") == "revisit", F.col("response.refers_to")
    )
    captures = captures.withColumn(
        "id", F.coalesce(original_id, F.concat("capture_id", F.lit("\n")))
    )
    return lookup(
        captures,
        {"id": originals},
        "left",
        spread_by="capture_id",
        typical_rows=originals,
        counted_in="count",
    ).drop("id", "count")


def _resolve_owners(records: DataFrame) -> DataFrame:
    """Map the `id` of each linked request or metadata record to `owner`, the id of its capture's primary record."""
    record_types = records.selectExpr("record_id AS other", "record_type AS other_type")
    refs = records.selectExpr(
        "record_id AS id", "record_type AS type", "explode(concurrent_to) AS other"
    )
    reverse_link = "(other AS id, other_type AS type, id AS other, type AS other_type)"
    links = refs.join(record_types, "other").selectExpr(
        f"inline(array((id, type, other, other_type), {reverse_link}))"
    )
    links = links.filter("type IN ('request', 'metadata')")
    candidates = stage(
        links.groupBy("id").agg(
            F.min(
                F.when(F.col("other_type").isin(*_RESPONSE_TYPES), F.col("other"))
            ).alias("answer"),
            F.min(
                F.when(
                    F.expr("type = 'metadata' AND other_type = 'request'"),
                    F.col("other"),
                )
            ).alias("request"),
        )
    )
    direct_owners = candidates.filter("answer IS NOT NULL").selectExpr(
        "id", "answer AS owner"
    )
    via_request = candidates.filter("answer IS NULL AND request IS NOT NULL")
    via_request = via_request.join(
        direct_owners.toDF("request", "owner"), "request", "left"
    )
    return direct_owners.union(via_request.select("id", F.coalesce("owner", "request")))
