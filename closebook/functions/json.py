"""Strict JSON parsing."""

from pyspark.sql.types import StructType

_STRICT = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    " 'columnNameOfCorruptRecord', '_corrupt')"
)


def parse_json_object(text: str, ddl: str) -> str:
    """Parse ``text`` as a struct; return null unless it is a single JSON object matching ``ddl``.

    ``from_json`` ignores trailing content after the first value. To detect it, the text is wrapped
    in an array between two sentinels, which stay in position only if the text is a single value.
    The sentinels contain the text's own digest, so the input cannot spoof them. Fields of type
    ``string`` or ``variant`` accept any JSON value.
    """
    sentinel = """'{"_guard":"', digest, '"}'"""
    envelope = (
        f"""concat('{{"values":[', {sentinel}, ',', {text}, ',', {sentinel}, ']}}')"""
    )
    schema = f"values array<struct<{ddl}, _guard string>>, _corrupt string"
    is_valid = (
        "e._corrupt IS NULL AND size(e.values) = 3 AND get(e.values, 1) IS NOT NULL"
        " AND get(e.values, 0)._guard = digest AND get(e.values, 2)._guard = digest"
    )
    parsed = f"from_json({envelope}, '{schema}', {_STRICT})"
    fields = ", ".join(
        f"e.values[1].{name} AS {name}" for name in StructType.fromDDL(ddl).names
    )
    validated = (
        f"transform(array({parsed}), e -> if({is_valid}, struct({fields}), NULL))[0]"
    )
    return f"transform(array(md5({text})), digest -> {validated})[0]"
