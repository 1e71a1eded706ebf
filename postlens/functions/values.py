"""Value cleaning: placeholders, empty arrays, string maps, counters."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from postlens.schemas import STRING_MAP

# Texts that legacy landing rows hold instead of a missing value.
PLACEHOLDERS = ("NaN", "null")


def placeholder_to_null(value: Column) -> Column:
    """The exact texts 'NaN' and 'null' become SQL null."""
    return F.when(~value.isin(*PLACEHOLDERS), value)


def default_empty(array: Column, element_type: T.DataType) -> Column:
    """A missing array becomes an empty one of the same element type."""
    return F.coalesce(array, F.array().cast(T.ArrayType(element_type)))


def to_string_maps(elements: Column) -> Column:
    """Array of JSON-object texts (or their Python-literal form, with single
    quotes) to an array of string-to-string maps; numbers become their
    decimal text, and None, True and False what they are in JSON.  An element
    that is not an object becomes null."""
    def parse(text: Column) -> Column:
        return F.from_json(text, STRING_MAP, {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})

    def as_json(text: Column) -> Column:
        for name, value in (("None", "null"), ("True", "true"), ("False", "false")):
            text = F.regexp_replace(text, rf"(?<=[:,\[]\s?){name}(?=\s*[,}}\]])", value)
        return text

    return F.transform(elements, lambda e: F.coalesce(parse(e), parse(as_json(e))))


def empty_to_null(value: Column) -> Column:
    """A value sent as an empty list (kept as the text '[]') becomes null."""
    return F.nullif(value, F.lit("[]"))


def as_counter(value: Column) -> Column:
    """64-bit counter; a value that does not fit becomes null instead of
    failing the query."""
    return value.try_cast("long")


def array_length(array: Column) -> Column:
    """Number of elements, repeats included; a null array counts 0."""
    return F.coalesce(F.size(array), F.lit(0)).cast("long")
