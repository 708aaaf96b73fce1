"""JSON-lines review records.

A review line counts only when it is one strict JSON object (RFC 8259) that
repeats none of its own keys.  Spark's variant parser rejects single quotes,
trailing commas, NaN and repeated keys at any depth; the few lines it rejects are
read a second time, where keys may repeat inside nested objects.  The brace check
rejects arrays, scalars and text trailing after the object.  Field values are kept only when they have the
JSON type asked for, so ``true``, numbers, arrays and null never turn into
text that would be counted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wordtide.operators.materialize import compute_once

_JSON_WS = "[ \\t\\n\\r]*"
# Two short patterns, as one that spans the line takes longer than parsing it.
_OPENS, _CLOSES = r"\A" + _JSON_WS + r"\{", r"\}" + _JSON_WS + r"\z"

#: The top-level keys that the analyses read, for lines with repeated keys further down.
_FIELDS = ("title variant, text variant, createdAt variant, hotelId variant, "
           "ratings struct<overall variant>")
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse_review(line: Column | str = "line") -> Column:
    """The line as a variant when it is one strict JSON object, else null.

    Of an object with repeated keys in a nested one, only the fields that the
    analyses read are kept.
    """
    c = F.col(line) if isinstance(line, str) else line
    # Inside an array, text after the object makes the line invalid or a second element.
    listed = F.concat(F.lit("["), c, F.lit("]"))
    parsed = F.try_parse_json(listed)
    alone = F.try_variant_get(parsed, "$[1]", "variant").isNull()
    return F.when(c.rlike(_OPENS) & c.rlike(_CLOSES), F.when(parsed.isNull(), _with_nested_repeats(listed)).when(
        alone, F.try_variant_get(parsed, "$[0]", "variant")))


def _with_nested_repeats(listed: Column) -> Column:
    """The fields of a listed object whose own keys are distinct, else null."""
    keys = F.transform(F.from_json(listed, "array<map<string,string>>", _STRICT), lambda entry: F.map_keys(entry))
    own = F.get(keys, F.lit(0))
    distinct = (F.size(keys) == 1) & (F.size(F.array_distinct(own)) == F.size(own))
    fields = F.get(F.from_json(listed, f"array<struct<{_FIELDS}>>", _STRICT), F.lit(0))
    return F.when(distinct, F.try_parse_json(F.to_json(fields)))


def json_type(doc: Column | str, key: str) -> Column:
    """Variant type name of a top-level key ('STRING', 'BIGINT', ...), or null."""
    d = F.col(doc) if isinstance(doc, str) else doc
    return F.schema_of_variant(F.try_variant_get(d, f"$.{key}", "variant"))


def json_string(doc: Column | str, key: str) -> Column:
    """A top-level key's value when it is a JSON string, else null."""
    d = F.col(doc) if isinstance(doc, str) else doc
    return F.when(json_type(d, key) == "STRING",
                  F.try_variant_get(d, f"$.{key}", "string"))


def json_integer(doc: Column | str, path: str) -> Column:
    """A value at ``path`` when it is a JSON integer that fits 64 bits."""
    d = F.col(doc) if isinstance(doc, str) else doc
    t = F.schema_of_variant(F.try_variant_get(d, f"$.{path}", "variant"))
    is_int = t.isin(*INTEGER_TYPES) | t.rlike(r"\ADECIMAL\([0-9]+,0\)\z")
    return F.when(is_int, F.try_variant_get(d, f"$.{path}", "bigint"))


def json_number(doc: Column | str, path: str) -> Column:
    """A value at ``path`` as a double when it is any JSON number."""
    d = F.col(doc) if isinstance(doc, str) else doc
    t = F.schema_of_variant(F.try_variant_get(d, f"$.{path}", "variant"))
    is_num = t.isin(*INTEGER_TYPES, "FLOAT", "DOUBLE") | t.startswith("DECIMAL")
    return F.when(is_num, F.try_variant_get(d, f"$.{path}", "double"))


def with_review_fields(df: DataFrame, line: str = "line", *, title: bool = False,
                       text: bool = False, created_at: bool = False,
                       hotel_id: bool = False, rating: bool = False) -> DataFrame:
    """Parse each line once and add the requested fields.

    Adds ``is_object`` (the line is a strict JSON object) and the typed
    fields, each null unless present with the expected JSON type.
    A table without ``line`` was parsed before and stays as it is.
    """
    if line not in df.columns:
        return df
    df = compute_once(df, _doc=parse_review(line))
    cols: dict[str, Column] = {"is_object": F.col("_doc").isNotNull()}
    if title:
        cols["title"] = json_string("_doc", "title")
    if text:
        cols["text"] = json_string("_doc", "text")
    if created_at:
        cols["created_at"] = json_string("_doc", "createdAt")
    if hotel_id:
        # The parser reads 4242.0 as an integer, so the number is checked as written too.
        written = F.get_json_object(line, "$.hotelId").rlike(r"\A-?[0-9]+\z")
        cols["hotel_id"] = F.when(written, json_integer("_doc", "hotelId"))
    if rating:
        cols["rating"] = json_number("_doc", "ratings.overall")
    return compute_once(df, **cols).drop("_doc")
