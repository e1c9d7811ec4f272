"""Validation of requests to start a batch run."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, size, when

from marketmill.functions.measures import matching_condition_names
from marketmill.functions.parsing import is_blank, parse_iso_time

# Allowed bucket and object key prefixes for batch run uploads.
BUCKET_PREFIX = "shop-"
KEY_PREFIXES = ("transactions/", "shipments/", "sellers/")


def validate_requests(
    requests: DataFrame,
    bucket_prefix: str = BUCKET_PREFIX,
    key_prefixes: Sequence[str] = KEY_PREFIXES,
) -> DataFrame:
    """Validate each request, adding an ``errors`` array, a ``valid`` flag and an HTTP ``status_code``.

    Checks are case-sensitive and values are not trimmed. A field is reported as missing or invalid, never both.
    """
    bucket = col("bucket_name")
    key = col("object_key")
    request_time = col("request_time")
    has_allowed_prefix = reduce(or_, map(key.startswith, key_prefixes), lit(False))
    errors = matching_condition_names(
        {
            "missing_bucket": is_blank(bucket),
            "missing_key": is_blank(key),
            "missing_timestamp": is_blank(request_time),
            "invalid_bucket": (bucket != "") & ~bucket.startswith(bucket_prefix),
            "invalid_key": (key != "") & ~has_allowed_prefix,
            "invalid_timestamp": (request_time != "")
            & parse_iso_time(request_time).isNull(),
        }
    )
    is_valid = size("errors") == 0
    result_columns = {
        "valid": is_valid,
        "status_code": when(is_valid, 200).otherwise(400),
    }
    return requests.withColumn("errors", errors).withColumns(result_columns)
