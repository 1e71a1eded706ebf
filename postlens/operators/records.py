"""Generic record shaping: flatten nested structs to leaf columns, make
column names plain, and conform a frame to a declared schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _leaves(schema: T.StructType, prefix: tuple[str, ...] = ()) -> list[tuple[str, ...]]:
    out = []
    for field in schema.fields:
        path = prefix + (field.name,)
        if isinstance(field.dataType, T.StructType):
            out.extend(_leaves(field.dataType, path))
        else:
            out.append(path)
    return out


def _column(path: tuple[str, ...]) -> Column:
    col = F.col(f"`{path[0]}`")
    for name in path[1:]:
        col = col[name]
    return col


def flatten_posts(df: DataFrame, sep: str = ".") -> DataFrame:
    """One column per leaf path of every struct column, named by the path
    joined with ``sep``; arrays are kept as they are, not expanded."""
    return df.select(*[_column(p).alias(sep.join(p)) for p in _leaves(df.schema)])


def normalize_names(df: DataFrame, old: str = ".", new: str = "_") -> DataFrame:
    """Replace ``old`` with ``new`` in every column name."""
    return df.toDF(*[c.replace(old, new) for c in df.columns])


def conform_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Exactly the columns of ``schema``, in its order and types: extra
    columns are dropped, missing ones are null, and a value that does not
    convert becomes null instead of failing.  Nested values of another shape
    (such as JSON texts meant as maps) must be converted first."""
    present = set(df.columns)
    return df.select(*[
        (F.col(f"`{f.name}`").try_cast(f.dataType) if f.name in present
         else F.lit(None).cast(f.dataType)).alias(f.name)
        for f in schema.fields
    ])
