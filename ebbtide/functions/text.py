"""Strict parsing of raw text, and escaping of data values used as column names."""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, DataType, StringType, StructType

_QUOTED_TEXT = r'"(?:[^"]++|"")*+'
_ENDS_INSIDE_QUOTES = rf'\A(?:(?:{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT}\z'
# Match the next number, starting at the end of the previous match and skipping strings and punctuation.
_JSON_NUMBER_PATTERN = r'\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+")*+)([\d-][\d.eE+-]*+)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "mistyped",
}


def is_blank(line: Column) -> Column:
    return ~line.rlike(r"(?U)\S")


def ends_inside_quotes(line: Column) -> Column:
    """Check whether a CSV line ends inside an unterminated quoted field."""
    return line.rlike(_ENDS_INSIDE_QUOTES)


def line_position() -> Column:
    """Return a sort key that orders lines by file path, then by position within the file."""
    return F.struct(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    )


def read_json_document(text: Column, value_type: DataType) -> Column:
    """Parse text expected to hold a single JSON value. Inspect the result with ``json_value`` and ``is_mistyped``.

    ``from_json`` stops at the end of the first value and ignores trailing content. Wrapping the text in
    an envelope detects this: the parser only reaches the ``closed`` flag if the text is well-formed.
    """
    envelope_schema = (
        StructType()
        .add("values", ArrayType(value_type))
        .add("closed", BooleanType())
        .add("mistyped", StringType())
    )
    wrapped_json = F.concat(F.lit('{"values":['), text, F.lit('],"closed":true}'))
    return F.from_json(wrapped_json, envelope_schema, _STRICT_JSON_OPTIONS)


def json_value(text: Column, document: Column) -> Column:
    """Return the parsed value, or null unless ``text`` is exactly one JSON value. Fields of the wrong type are null."""
    # The parser treats an invalid escape as a type mismatch, and text containing a bracket may have closed the
    # envelope itself. Reparse these rare cases as a plain object member, where both are syntax errors.
    member_json = F.concat(F.lit('{"value":'), text, F.lit(',"closed":true}'))
    needs_reparse = is_mistyped(document) | text.contains("]")
    is_valid = F.when(
        needs_reparse,
        F.from_json(member_json, "closed boolean", _STRICT_JSON_OPTIONS)["closed"],
    ).otherwise(True)
    return F.when(
        document["closed"] & is_valid & (F.size(document["values"]) == 1),
        F.get(document["values"], 0),
    )


def preserve_number_literals(
    text: Column, record: Column, schema: StructType
) -> Column:
    """Restore the original number literals from ``text`` in the string fields of the parsed ``record``.

    The parser converts numbers through a double, which can alter them. Only rows with a number, array or object in
    a string field are reparsed, with their numbers quoted. Each number is delimited by a hash of the text, which the
    text itself cannot contain, so that only the added quotes are stripped afterwards.
    """
    string_fields = [
        field.name for field in schema if isinstance(field.dataType, StringType)
    ]
    marker = F.sha2(text, 256)
    replacement = F.concat(F.lit('$1"<'), marker, F.lit("$2>"), marker, F.lit('"'))
    quoted_json = F.regexp_replace(text, F.lit(_JSON_NUMBER_PATTERN), replacement)
    reparsed = F.from_json(
        quoted_json, StructType([schema[name] for name in string_fields])
    )
    marker_pattern = F.concat(
        F.lit('"?<'), marker, F.lit("([^>]++)>"), marker, F.lit('"?')
    )

    def restore_literals(marked_record: Column) -> Column:
        restored = {
            name: F.regexp_replace(marked_record[name], marker_pattern, F.lit("$1"))
            for name in string_fields
        }
        return F.struct(
            *(restored.get(name, record[name]).alias(name) for name in schema.names)
        )

    has_number = record.isNotNull() & text.rlike(
        rf'"(?:{"|".join(string_fields)})"\s*:\s*[\d\[{{-]'
    )
    return F.when(
        has_number, F.transform(F.array(reparsed), restore_literals)[0]
    ).otherwise(record)


def is_mistyped(document: Column) -> Column:
    """Check whether any part of the document does not match its declared type."""
    return document["mistyped"].isNotNull()


def escape_name(name: str) -> str:
    """Percent-encode characters outside ``a-z0-9_``, so that names differing only in case map to distinct columns."""
    return re.sub(
        r"[^a-z0-9_]",
        lambda match: "".join(f"%{byte:02x}" for byte in match[0].encode()),
        name,
    )


def unescape_name(column: str) -> str:
    return unquote(column)
