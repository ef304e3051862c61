"""Fields of a vendor document, read as column expressions.

The document is parsed once per row with a narrow schema (three measures in
one currency), so a scan can extract the measures before any shuffle
and never carries the text further than it must.  Every extractor gives NULL
for a document that is not a JSON object, an absent path or key, a JSON null,
a non-numeric value, NaN or an infinity.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quotebook.sources.schemas import market_document

PRICE = "current_price"
MARKET_CAP = "market_cap"
VOLUME = "total_volume"
_LAST_FIELD = "end of document"


def finite_or_null(value: Column) -> Column:
    """``value`` when it is a finite double, else NULL (NaN and infinities too)."""
    return F.when(~F.isnan(value) & (F.abs(value) != F.lit(float("inf"))), value)


def nan_to_null(value: Column) -> Column:
    """NaN becomes NULL; other values, infinities included, pass through."""
    return F.when(~F.isnan(value), value)


def market_data(response: Column | str, currency: str = "usd") -> Column:
    """The parsed ``market_data`` struct of a document (NULL when the text isn't one JSON object).

    The parser stops where the first object ends.  The text is therefore parsed as
    a field of an outer object, whose last field is only reached if the text holds
    one object and nothing else.
    """
    text = F.col(response) if isinstance(response, str) else response
    whole = T.StructType([T.StructField("document", market_document(currency)), T.StructField(_LAST_FIELD, T.BooleanType())])
    parsed = F.from_json(F.concat(F.lit('{"document":'), text, F.lit(f',"{_LAST_FIELD}":true}}')), whole,
                         {"allowSingleQuotes": "false"})
    # The lambda refers to the parsed text twice, but parses it once.
    return F.transform(F.array(parsed), lambda p: F.when(p[_LAST_FIELD], p["document"]["market_data"]))[0]


def measure(parsed_market_data: Column, field: str, currency: str = "usd") -> Column:
    """One measure of an already parsed ``market_data`` struct, finite or NULL."""
    return finite_or_null(parsed_market_data.getField(field).getField(currency))


def json_price(response: Column | str, currency: str = "usd") -> Column:
    """``market_data.current_price.<currency>`` of a document as a double."""
    return measure(market_data(response, currency), PRICE, currency)


def json_market_cap(response: Column | str, currency: str = "usd") -> Column:
    """``market_data.market_cap.<currency>`` of a document as a double."""
    return measure(market_data(response, currency), MARKET_CAP, currency)


def json_volume(response: Column | str, currency: str = "usd") -> Column:
    """``market_data.total_volume.<currency>`` of a document as a double."""
    return measure(market_data(response, currency), VOLUME, currency)
