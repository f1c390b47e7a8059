"""Strict reading of JSON array documents held in a string column.

Spark's JSON functions are lenient in ways that matter for a landing zone: they
read the first value of a JSON Lines document, ignore trailing text and rewrite
number literals (``12.30`` becomes ``12.3``). Landing validation needs the
opposite, so this one step is a vectorised Arrow UDF around Python's strict
parser: a document is accepted only when it is exactly one JSON array of
objects, and each requested field comes back as its literal text together with
its JSON type. All later validation and typing happens in Spark expressions.
"""

from __future__ import annotations

import json
import sys
from collections.abc import Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers run this module's functions; ship them by value so that the
# package need not be installed on every executor.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# JSON type tags of a field; a field that is absent has no tag (null).
STRING, NUMBER, NULL, BOOLEAN, OBJECT, ARRAY = "string", "number", "null", "boolean", "object", "array"


# Documents of an Arrow batch that are parsed before their records become Arrow data.
_DOCUMENTS_AT_ONCE = 64


class _Literal(str):
    """A number kept exactly as written in the document."""


def _field(value) -> tuple[str | None, str]:
    if value is None:
        return None, NULL
    if isinstance(value, _Literal):
        return str(value), NUMBER
    if isinstance(value, bool):
        return ("true" if value else "false"), BOOLEAN
    if isinstance(value, str):
        return value, STRING
    if isinstance(value, dict):
        return json.dumps(value, ensure_ascii=False), OBJECT
    return json.dumps(value, ensure_ascii=False), ARRAY


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


def _parse_document(doc: str | None, fields: Sequence[str]):
    if doc is None:
        return None
    try:
        value = json.loads(doc, parse_float=_Literal, parse_int=_Literal, parse_constant=_no_constant)
        # Half of a surrogate pair is valid as an escape, but no text can hold it.
        json.dumps(value, ensure_ascii=False).encode()
    except (ValueError, RecursionError):
        return None
    if not isinstance(value, list) or not all(isinstance(e, dict) for e in value):
        return None
    records = []
    for element in value:
        rec = {}
        for f in fields:
            if f in element:
                text, kind = _field(element[f])
            else:
                text, kind = None, None
            rec[f] = text
            rec[f"{f}__type"] = kind
        records.append(rec)
    return records


def record_schema(fields: Sequence[str]) -> T.ArrayType:
    struct = T.StructType(
        [sf for f in fields for sf in (T.StructField(f, T.StringType()), T.StructField(f"{f}__type", T.StringType()))]
    )
    return T.ArrayType(struct)


def parse_documents(docs: pa.Array, fields: Sequence[str]) -> pa.Array:
    """The records of each document, or null.

    Python objects take many times the memory of the text, so only a few documents are held as such.
    """
    kind = pa.list_(pa.struct([(name, pa.string()) for f in fields for name in (f, f"{f}__type")]))
    parts = (docs.slice(at, _DOCUMENTS_AT_ONCE) for at in range(0, len(docs), _DOCUMENTS_AT_ONCE))
    parsed = [pa.array([_parse_document(d, fields) for d in part.to_pylist()], kind) for part in parts]
    return pa.concat_arrays(parsed) if parsed else pa.array([], kind)


def json_array_records(content: str | Column, fields: Sequence[str]) -> Column:
    """Array of records (field text and ``<field>__type`` per field), or null.

    Null means the document is not exactly one JSON array of objects:
    truncated, JSON Lines, a bare object, an array holding non-objects, or
    trailing text after the array.
    """
    names = tuple(fields)

    @F.arrow_udf(record_schema(names))
    def parse(docs: pa.Array) -> pa.Array:
        return parse_documents(docs, names)

    return parse(F.col(content) if isinstance(content, str) else content)
