"""Column expressions shared by the jobs.  All are built-in Spark expressions."""

from strata.functions.json import document, is_json, parse_variant
from strata.functions.time import utc_date, utc_hour
from strata.functions.urls import id_from_url, url_from_id

__all__ = ["document", "is_json", "parse_variant", "utc_date", "utc_hour",
           "id_from_url", "url_from_id"]
