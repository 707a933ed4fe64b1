"""Gate landed HTTP requests and build their archive rows.

The first matching rule decides a request's outcome:

* status 500 when the method is not exactly ``POST`` (``post`` fails too),
  with the error ``<METHOD> method is not supported``;
* status 415 when the body is null or not exactly one JSON value, with the
  error ``Function only works with JSON. Error: malformed_json``;
* status 204 otherwise: any JSON value passes, whatever its fields.

Content type plays no part.  Accepted bodies are archived as one-line JSON
with their arrival time cut to the second.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.functions.json import parse_strict_json

ACCEPTED, WRONG_METHOD, NOT_JSON = 204, 500, 415
NOT_JSON_ERROR = "Function only works with JSON. Error: malformed_json"
METHOD_ERROR_SUFFIX = " method is not supported"


def gate(requests: DataFrame) -> DataFrame:
    """Add ``status``, ``error`` and ``_ep_doc`` (the parsed body) to requests.

    The body is parsed once, behind a generator, so later filters on the
    status do not repeat the parse.
    """
    parsed = requests.select("*", F.inline(F.array(F.struct(parse_strict_json(F.col("body")).alias("_ep_doc")))))
    status = (
        F.when(F.col("method") != "POST", F.lit(WRONG_METHOD))
        .when(F.col("_ep_doc").isNull(), F.lit(NOT_JSON))
        .otherwise(F.lit(ACCEPTED))
    )
    error = (
        F.when(status == WRONG_METHOD, F.concat(F.col("method"), F.lit(METHOD_ERROR_SUFFIX)))
        .when(status == NOT_JSON, F.lit(NOT_JSON_ERROR))
    )
    return parsed.select("*", status.cast("int").alias("status"), error.alias("error"))


def request_status(requests: DataFrame) -> DataFrame:
    """``(request_id, status, error)`` for every request."""
    return gate(requests).select("request_id", "status", "error")


def archive_rows(gated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Archive rows ``(timestamp, raw)`` of accepted requests from :func:`gate`.

    ``timestamp`` is the arrival time cut to the whole second (UTC) and
    ``raw`` the body with its line breaks as spaces.  Valid JSON has line breaks
    only between values, so the text stays the same value to the last digit.
    """
    return gated.where(F.col("status") == ACCEPTED).select(
        *keep,
        F.date_trunc("second", F.col("received_at")).alias("timestamp"),
        F.translate("body", "\r\n", "  ").alias("raw"),
    )
