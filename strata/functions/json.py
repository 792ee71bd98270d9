"""JSON text to typed columns, parsing each document once.

A body is parsed into a variant with ``try_parse_json`` (NULL when the text is
not JSON at all, for example truncated or HTML).  Typed fields are then read
from the variant with a declared schema: unknown fields are ignored, an absent
or null field reads as NULL, and a value that is not an object reads as NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T


def parse_variant(body: Column | str) -> Column:
    """Variant of a JSON text, NULL when it is not one complete JSON value.

    The parser ignores what follows a value.  So the text is parsed as the first
    of two array elements, and counts only if its own checksum is the second.
    """
    body = body if isinstance(body, Column) else F.col(body)
    mark = F.md5(body)
    pair = F.try_parse_json(F.concat(F.lit("["), body, F.lit(',"'), mark, F.lit('"]')))
    # Checked within an array: a conditional expression would parse the text again for its result.
    whole = F.filter(F.array(pair), lambda p: F.try_variant_get(p, "$[1]", "string") == mark)
    return F.try_variant_get(F.get(whole, F.lit(0)), "$[0]", "variant")


def nesting(body: Column | str) -> Column:
    """How deep objects and arrays of a text lie in each other; 0 unless all that open also close."""
    body = body if isinstance(body, Column) else F.col(body)
    marks = F.regexp_replace(F.regexp_replace(body, r'"(?:[^"\\]|\\.)*+"', ""), r"[^\[\]{}]+", "")
    depths = F.aggregate(
        F.split(marks, ""), F.struct(F.lit(0).alias("now"), F.lit(0).alias("most")),
        lambda d, mark: F.struct(
            (d["now"] + F.when(mark.isin("[", "{"), 1).when(mark.isin("]", "}"), -1).otherwise(0)).alias("now"),
            F.greatest(d["most"], d["now"] + F.when(mark.isin("[", "{"), 1).otherwise(0)).alias("most")))
    return F.when(depths["now"] == 0, depths["most"]).otherwise(0)


def is_json(body: Column | str) -> Column:
    """True when the text is one JSON value; false for NULL or broken text."""
    return parse_variant(body).isNotNull()


def document(variant: Column, schema: T.DataType, path: str = "$") -> Column:
    """Typed value at ``path`` of a parsed variant; NULL unless it fits ``schema``.

    With a struct schema at ``$`` the result is NULL unless the text is a JSON
    object, which is how jobs tell an object document from any other value.
    """
    return F.try_variant_get(variant, path, schema.simpleString())
