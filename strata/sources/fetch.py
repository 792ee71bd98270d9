"""Fetching documents for a work list on the executors.

The transport is supplied by the caller (an HTTP client in production, a
fake in tests): ``fetcher(url) -> (status_code, body)``.  URLs are spread over
``partitions`` tasks and fetched inside ``mapInPandas``, so requests run in
parallel across the cluster instead of one at a time on one machine.  The
result has the columns of ``api_responses`` and is meant to be appended
there; the loads then read it like any other landed response.

``response_id`` is a hash of the URL and the run stamp, so a retried task
produces the same ids and re-landing the same batch id replaces, not adds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.time import utc_timestamp
from strata.sources import schemas

Fetcher = Callable[[str], tuple[int, "str | None"]]


def fetch_responses(work: DataFrame, url_col: str, resource: str, fetcher: Fetcher,
                    run_ts, partitions: int = 64) -> DataFrame:
    """One response row per distinct URL of ``work``."""
    urls = (work.select(F.col(url_col).alias("request_url")).filter(F.col("request_url").isNotNull())
            .distinct().repartition(partitions, "request_url"))

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            results = [fetcher(url) for url in batch["request_url"]]
            yield pd.DataFrame({
                "request_url": batch["request_url"],
                "status_code": pd.Series([int(s) for s, _ in results], dtype="int32"),
                "body": [b for _, b in results],
            })

    fetched = urls.mapInPandas(fetch, "request_url string, status_code int, body string")
    stamp = utc_timestamp(run_ts)
    return fetched.select(
        F.xxhash64("request_url", stamp).alias("response_id"), "request_url",
        F.lit(resource).alias("resource"), "status_code", "body",
        stamp.alias("fetched_at")).select(*schemas.API_RESPONSES.fieldNames())


def answers_from(documents: DataFrame) -> Callable[[DataFrame, str, object], DataFrame]:
    """A request function that a stored copy of an API answers instead of the network.

    ``documents`` has document_id, request_url, status_code and body.  The
    greatest document_id of a URL counts; a URL without a row is not found (404).
    """
    def request(urls: DataFrame, resource: str, run_ts) -> DataFrame:
        stamp = utc_timestamp(run_ts)
        newest = documents.join(urls, "request_url", "left_semi").groupBy("request_url").agg(
            F.max_by(F.struct("status_code", "body"), "document_id").alias("answer"))
        return urls.join(newest, "request_url", "left").select(
            F.xxhash64("request_url", stamp).alias("response_id"), "request_url",
            F.lit(resource).alias("resource"),
            F.when(F.col("answer").isNull(), 404).otherwise(F.col("answer.status_code")).alias("status_code"),
            F.col("answer.body").alias("body"), stamp.alias("fetched_at"))

    return request
