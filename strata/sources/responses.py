"""Landed API responses: which are usable, which failed, and the newest per URL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.json import document, parse_variant
from strata.operators.latest import first_per_key, newest_first, descending_nulls_last

# Status of a successful response.
STATUS_OK = 200


def with_document(responses: DataFrame, schema: T.StructType, doc: str = "doc") -> DataFrame:
    """Parse each body once; ``doc`` is the typed object (NULL unless an object)."""
    return responses.withColumn("_variant", parse_variant("body")).withColumn(
        doc, document(F.col("_variant"), schema))


def usable(responses: DataFrame, schema: T.StructType, resource: str | None = None,
           require_object: bool = True, doc: str = "doc") -> DataFrame:
    """Responses with status 200 whose body parses, with their typed document.

    ``require_object`` keeps only bodies that are JSON objects; otherwise any
    complete JSON value is accepted (its document may then be NULL).
    """
    rows = responses.filter(F.col("status_code") == STATUS_OK)
    if resource is not None:
        rows = rows.filter(F.col("resource") == resource)
    rows = with_document(rows, schema, doc)
    valid = F.col(doc).isNotNull() if require_object else F.col("_variant").isNotNull()
    return rows.filter(valid).drop("_variant")


def newest_per_url(responses: DataFrame, url: str = "request_url") -> DataFrame:
    """The newest response per URL: greatest fetched_at, then greatest response_id."""
    order = newest_first("fetched_at") + descending_nulls_last(["response_id"])
    return first_per_key(responses, [url], order)


def failure_reason(status: Column, body: Column) -> Column:
    """'status' for a non-200 status, 'unparsable' for a missing or broken body, else NULL."""
    return (F.when(status.isNull() | (status != STATUS_OK), F.lit("status"))
            .when(parse_variant(body).isNull(), F.lit("unparsable")))
