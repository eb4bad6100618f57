"""Reading fields of one raw archive line with the source's defaults.

A line is parsed once into a VARIANT, which keeps the difference between a
JSON null and an absent key. A line counts as a record only when, stripped of
white space, it is exactly one JSON object: blank lines, truncated text,
arrays, scalars and text after the object all give no record.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: ASCII white space, the
# information separators and the Unicode space characters.
WHITE_SPACE = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
               "\u2028\u2029\u202f\u205f\u3000")


def stripped(line: Column) -> Column:
    """The line without leading and trailing white space."""
    return F.trim(line, F.lit(WHITE_SPACE))


# Characters from which a line may hold a text that the plain parser refuses.
LONG_LINE = 20_000_000
ANY_LENGTH = {"maxStringLen": str(2**31 - 1)}


def parse(text: Column) -> Column:
    """Stripped text and a mark derived from it, as one VARIANT array.

    The parser stops after the first value, so text after the line's object
    would go unseen. Inside an array that ends with the mark it cannot: the
    mark is the second element only if the line is exactly one value.
    """
    marked = F.concat(F.lit("["), text, F.lit(',"'), _mark(text), F.lit('"]'))
    return F.when(F.length(text) >= LONG_LINE, F.from_json(marked, "variant", ANY_LENGTH)).otherwise(F.try_parse_json(marked))


def _mark(text: Column) -> Column:
    return F.xxhash64(text).cast("string")


def single_object(text: Column, parsed: Column) -> Column:
    """The line's object as a VARIANT, NULL when the line is anything else."""
    single = text.startswith("{") & (F.try_variant_get(parsed, "$[1]", "string") == _mark(text))
    return F.when(F.coalesce(single, F.lit(False)), F.variant_get(parsed, "$[0]", "variant"))


def _field(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def text_or(v: Column, path: str, absent: str, null: str | None) -> Column:
    """A field as text: ``absent`` when missing, ``null`` when JSON null.

    Numbers become their digits. With ``null=None`` a JSON null counts as
    missing.
    """
    value = F.try_variant_get(v, path, "string")
    if null is None:
        return F.coalesce(value, F.lit(absent))
    return (F.when(F.is_variant_null(_field(v, path)), F.lit(null))
            .otherwise(F.coalesce(value, F.lit(absent))))


def id_text(v: Column, line: Column) -> Column:
    """The event id as text; a number too long for a VARIANT keeps its digits."""
    long_number = F.schema_of_variant(_field(v, "$.id")) == "DOUBLE"
    return F.when(long_number, F.from_json(stripped(line), "id string", ANY_LENGTH)["id"]).otherwise(
        text_or(v, "$.id", "", "None"))


def payload_text(v: Column, line: Column) -> Column:
    """The payload as JSON text: ``{}`` when absent, NULL when JSON null.

    A VARIANT holds numbers of up to 38 digits; payloads of lines with longer
    ones are copied from the line.
    """
    field = _field(v, "$.payload")
    nested = F.schema_of_variant(field).rlike("^(OBJECT|ARRAY)")
    return (F.when(field.isNull(), F.lit("{}"))
            .when(F.is_variant_null(field), F.lit(None).cast("string"))
            .when(line.rlike(r"\d[\d.]{38}") & nested, F.from_json(stripped(line), "payload string", ANY_LENGTH)["payload"])
            .otherwise(F.to_json(field)))


def truthy(v: Column, path: str) -> Column:
    """JSON true, a non-empty string or a non-zero number; anything else false."""
    field = _field(v, path)
    kind = F.schema_of_variant(field)
    as_number = F.try_variant_get(field, "$", "double")
    return (F.when(field.isNull(), F.lit(False))
            .when(kind == "BOOLEAN", F.try_variant_get(field, "$", "boolean"))
            .when(kind == "STRING", F.length(F.try_variant_get(field, "$", "string")) > 0)
            .when(kind.rlike("^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"),
                  F.coalesce(as_number != 0, F.lit(False)))
            .otherwise(F.lit(False)))
