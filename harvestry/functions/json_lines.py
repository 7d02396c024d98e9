"""Strict parsing of JSON Lines input, one object per line."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from harvestry.schemas import BIGINT, STRING, string_schema, schema

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unread",
}


def parse_json_record(line: Column, record_schema: StructType) -> Column:
    """Parse a line into a struct, or return null unless it is exactly one valid JSON object.

    Fields are strings or (nested) string arrays. An array or element with the wrong type becomes
    null without affecting other values. Only those lines and malformed ones are parsed twice.
    """
    fallback = F.transform(
        _parse_single_object(line, string_schema(record_schema.names)),
        lambda record: F.struct(
            *(
                _parse_nested_arrays(record[field.name], field.dataType).alias(
                    field.name
                )
                for field in record_schema
            )
        ),
    )
    return F.get(F.coalesce(_parse_single_object(line, record_schema), fallback), 0)


def _parse_single_object(line: Column, record_schema: StructType) -> Column:
    """Return a one-element array if the line is a single object matching the schema, else null.

    ``from_json`` ignores trailing content after the first value. Inside a wrapper object, trailing
    content either causes a syntax error or hides the wrapper's last field. That field contains the
    line's hash, so the input can't spoof it.
    """
    line_hash = F.xxhash64(line)
    suffix = F.concat(F.lit('],"seal":'), line_hash.cast(STRING), F.lit("}"))
    wrapped = F.concat(F.lit('{"objects":['), line, suffix)
    wrapper_schema = schema(
        objects=ArrayType(record_schema), seal=BIGINT, unread=STRING
    )

    def unwrap(parsed: Column) -> Column:
        objects = parsed["objects"]
        is_single = (F.size(objects) == 1) & F.get(objects, 0).isNotNull()
        return F.when(
            (parsed["seal"] == line_hash) & parsed["unread"].isNull() & is_single,
            objects,
        )

    return F.get(
        F.transform(
            F.array(F.from_json(wrapped, wrapper_schema, _STRICT_JSON_OPTIONS)), unwrap
        ),
        0,
    )


def _parse_nested_arrays(text: Column, data_type: DataType) -> Column:
    """Recursively parse a JSON string as nested arrays, one level at a time."""
    if not isinstance(data_type, ArrayType):
        return text
    elements = F.from_json(text, ArrayType(STRING))
    return F.transform(
        elements, lambda element: _parse_nested_arrays(element, data_type.elementType)
    )
