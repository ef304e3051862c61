"""The fields that vendor documents hold, found without a list of expected ones."""

from __future__ import annotations

import json
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_TYPES = {str: "string", float: "number", bool: "boolean", type(None): "null", list: "list", tuple: "object"}


def _constant(name: str) -> float:
    if name != "NaN":
        raise ValueError(f"{name} is not JSON")
    return float("nan")


# Objects become tuples of pairs, so repeated keys all count.
_DECODER = json.JSONDecoder(object_pairs_hook=tuple, parse_int=float, parse_constant=_constant)


def document_fields(text: str) -> set[tuple[str, str]]:
    """``(path, type)`` of all values inside a document; none if it isn't a single JSON object that can be read."""
    try:
        document = _DECODER.decode(text)
    except (ValueError, RecursionError):
        return set()
    found, open_values = set(), [(None, document)] if type(document) is tuple else []
    while open_values:
        path, value = open_values.pop()
        inner = [(k if path is None else f"{path}.{k}", v) for k, v in value] if type(value) is tuple else [(f"{path}[]", v) for v in value]
        for place, item in inner:
            found.add((place, _TYPES[type(item)]))
            if type(item) in (tuple, list):
                open_values.append((place, item))
    return found


def field_history(landing: DataFrame) -> DataFrame:
    """Per path and type of the fetched documents' values: landings that hold it, the first and the last.

    Tasks add up their own landings first, so only distinct fields are shuffled.
    """
    def fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, str], list[int]] = {}
        for batch in batches:
            for text, at in zip(batch.column(0), batch.column(1).to_pylist()):
                for field in document_fields(text.as_py()):
                    many, first, last = seen.get(field, (0, at, at))
                    seen[field] = [many + 1, min(first, at), max(last, at)]
        # An escaped half of a surrogate pair can't be stored as text.
        names = [[part.encode("utf-8", "replace").decode() for part in field] for field in seen]
        yield pa.RecordBatch.from_arrays(
            [pa.array([n[i] for n in names], pa.string()) for i in (0, 1)] + [pa.array([v[i] for v in seen.values()], pa.int64()) for i in range(3)],
            ["path", "type", "many", "first", "last"])

    rows = landing.where("status = 200 and response is not null").select("response", F.unix_micros("landed_at").alias("at"))
    return (rows.mapInArrow(fields, "path string, type string, many long, first long, last long").groupBy("path", "type")
            .agg(F.sum("many").alias("n_landings"), F.timestamp_micros(F.min("first")).alias("first_landed_at"),
                 F.timestamp_micros(F.max("last")).alias("last_landed_at")))
