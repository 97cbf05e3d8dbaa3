"""JSON column functions over text.

Spark's own functions read the first value of a text and ignore what follows.
Here a text counts as JSON only if it is one valid object or array from end to
end. To prove where the value ends, the text is parsed as the first element of
an array whose second element is a hash of the text: only a text that is exactly
one value puts its own hash there. Members are then read from the text itself, so
repeated keys (the first counts) and texts of any size are fine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false", "maxStringLen": "2147483647"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole(text: Column | str, start: str) -> Column:
    """True when the text is one valid JSON value that begins with one of the characters in `start`."""
    text = _col(text)
    own = F.xxhash64(text).cast("string")
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit(","), own, F.lit("]")), "array<string>", _STRICT)
    whole = F.when(text.rlike(rf"^[ \t\r\n]*[{start}]"), F.get(parsed, F.lit(1)) == own)
    return F.coalesce(whole, F.lit(False))


def is_document(text: Column | str) -> Column:
    """True when the text is one whole JSON object or array; false otherwise, NULL included."""
    return _whole(text, r"\[\{")


def is_array(text: Column | str) -> Column:
    """True when the text is one whole JSON array."""
    return _whole(text, r"\[")


def is_object(text: Column | str) -> Column:
    """True when the text is one whole JSON object."""
    return _whole(text, r"\{")


def _written(text: Column | str, path: str) -> Column:
    """The value at `path` as it is written in a text that is JSON: strings keep their quotes, null is NULL."""
    return F.get_json_object(F.concat(F.lit("["), _col(text), F.lit("]")), "$[*]" + path.removeprefix("$"))


def json_value(text: Column | str, path: str) -> Column:
    """The JSON scalar at `path` of a text that is JSON, as text.

    Missing members, JSON null, objects and arrays all give NULL.
    """
    written = _written(text, path)
    return F.when(written.startswith('"'), F.get_json_object(F.concat(F.lit("["), written, F.lit("]")), "$[0]")).when(
        ~written.rlike(r"^[\[\{]") & (written != "null"), written
    )


def json_query(text: Column | str, path: str) -> Column:
    """The JSON object or array at `path` of a text that is JSON, as text; NULL for scalars and missing members."""
    written = _written(text, path)
    return F.when(written.rlike(r"^[\[\{]"), written)


def open_json(text: Column | str) -> Column:
    """The members of a text that is one JSON object as a map from name to text, in order; else NULL.

    Nested values are JSON text, JSON null is NULL.
    """
    return F.when(is_object(text), F.from_json(_col(text), "map<string,string>", _STRICT))


def vector_from_json(array: Column, size: int) -> Column:
    """A JSON array text of exactly `size` numbers as 32-bit floats, else NULL."""
    vector = F.from_json(F.when(~array.contains('"'), array), "array<float>", _STRICT)
    return F.when((F.size(vector) == size) & F.forall(vector, lambda x: x.isNotNull()), vector)


LABEL_PATHS = {
    "DatasetId": "$.DatasetId",
    "ReportId": "$.Sources[0].ReportId",
    "VisualId": "$.Sources[0].VisualId",
    "Operation": "$.Sources[0].Operation",
}


def label_fields(label: Column | str) -> Column:
    """Struct of the report fields carried in a statement label.

    DatasetId, and ReportId, VisualId and Operation of the first source; each
    NULL when the label is not a whole JSON document or the value is not a
    scalar.
    """
    document = F.when(is_document(label), _col(label))
    return F.struct(*[json_value(document, p).alias(n) for n, p in LABEL_PATHS.items()])
