"""Column expressions for text processing that use only built-in Spark functions."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Captures the host (group 1) and path (group 2) after the first "://".
_URL_PATTERN = r"://([^/?#]*)([^?#]*)"


def string_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def document_key() -> dict[str, Column]:
    """Return a composite key that handles null or duplicate IDs. Rows share a key only if both ID and text match."""
    return {
        "doc_id": F.col("doc_id").cast("long"),
        "text_hash": F.xxhash64(string_or_empty("text")),
    }


def alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def columns_except(df: DataFrame, names: list[str]) -> list[Column]:
    return [
        F.col("`" + name.replace("`", "``") + "`") for name in df.drop(*names).columns
    ]


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``. Catalyst would otherwise inline it into every lambda that uses it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Expand an expensive struct expression into top-level columns, evaluating it only once per row."""
    fields = F.inline(F.array(struct))
    return df.select(*columns_except(df, df.select(fields).columns), fields)


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Literal replacement is faster than a regex."""
    for whitespace in "\t\n\v\f\r":
        text = F.replace(text, F.lit(whitespace), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def sliding_windows(
    items: Column, width: int, combine: Callable[..., Column]
) -> Column:
    """Apply ``combine`` to each window of ``width`` elements. ``items`` must be a plain column or bound by ``let``."""
    heads = F.slice(items, 1, F.greatest(F.size(items) - (width - 1), F.lit(0)))
    return F.transform(
        heads,
        lambda head, i: combine(
            head, *(F.get(items, i + offset) for offset in range(1, width))
        ),
    )


def phrase(*parts: Column) -> Column:
    return F.concat_ws(" ", *parts)


def url_host(url: Column) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` to ``/``, ``?``, ``#`` or the end; empty if absent."""
    return F.translate(
        F.regexp_extract(url, _URL_PATTERN, 1), ascii_uppercase, ascii_lowercase
    )


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host to ``?``, ``#`` or the end; empty if the URL has no ``://``."""
    return F.regexp_extract(url, _URL_PATTERN, 2)
