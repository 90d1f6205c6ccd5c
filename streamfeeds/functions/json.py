"""JSON expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamfeeds.functions._cols import ColumnOrName, to_col


#: Only standard JSON: no single quotes, and no NaN or Infinity.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json(col: ColumnOrName, schema: T.StructType) -> Column:
    """Parse JSON text into a struct with a declared schema.

    Spark's default (permissive) reader is used on purpose: text that is not a
    complete JSON object gives a struct of nulls instead of failing the job,
    a field that cannot be converted is null on its own, and JSON numbers read
    into a string field keep their value (``7.50`` becomes ``7.5``, ``7``
    stays ``7``). Text after the object is ignored; see
    ``parse_whole_json``.
    """
    return F.from_json(to_col(col), schema, STRICT)


def parse_whole_json(col: ColumnOrName, schema: T.StructType) -> Column:
    """An array with the one record that JSON text holds, for ``transform`` or ``inline``.

    Like ``parse_json``, but text after the object makes the record null, too.
    The text is read as the first element of a list that ends with a hash of
    it, so text that closes the list or adds elements gives itself away.
    """
    c = to_col(col)
    mark = F.xxhash64(c).cast("string")
    text = F.concat(F.lit("["), c, F.lit(f',{{"{_END}":"'), mark, F.lit('"}]'))
    listed = F.from_json(text, T.ArrayType(T.StructType([*schema.fields, T.StructField(_END, T.StringType())])), STRICT)

    def record(found: Column) -> Column:
        first = F.get(found, 0)
        whole = (F.size(found) == 2) & first.isNotNull() & (F.get(found, 1)[_END] == mark)
        return F.when(whole, F.struct(*[first[name].alias(name) for name in schema.names]))

    return F.transform(F.array(listed), record)


_END = "_end"


def is_json_object(col: ColumnOrName) -> Column:
    """Whether a string is valid UTF-8 text of one complete JSON object, and nothing else."""
    c = to_col(col)
    anything = T.StructType([T.StructField("_", T.StringType())])
    return F.coalesce(F.is_valid_utf8(c) & F.get(parse_whole_json(c, anything), 0).isNotNull(), F.lit(False))


def typed_field(text: ColumnOrName, name: str, kind: str) -> Column:
    """A field of a JSON object's text if its value has the given type, such as STRING or BIGINT; else null."""
    value = F.try_variant_get(F.try_parse_json(to_col(text)), f"$.{name}", "variant")
    return F.when(F.schema_of_variant(value) == kind, F.try_variant_get(value, "$", kind))


def plain_number(value: ColumnOrName, text: ColumnOrName, field: str) -> Column:
    """``value``, the ``field`` that was read from ``text``, without an exponent.

    Spark writes some JSON numbers with one: ``0.0005`` as ``5.0E-4``. Their
    decimal point is moved instead. A quoted string stays as it is written; only
    texts with such a value are looked at again to tell the two apart.
    """
    c = to_col(value)
    part = lambda i: F.regexp_extract(c, _WITH_EXPONENT, i)
    digits = F.rtrim(F.concat(part(2), part(3)), F.lit("0"))
    exponent = part(4).try_cast("int")
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    size = exponent + 1
    rest = F.substring(digits, size + 1, F.length(digits))
    large = F.concat(F.rpad(F.substring(digits, F.lit(1), size), size, F.lit("0")), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(to_col(text)), f"$.{field}", "variant"))
    number = c.rlike(_WITH_EXPONENT) & (F.coalesce(kind, F.lit("")) != "STRING")
    return F.when(number, F.concat(part(1), F.when(exponent < 0, small).otherwise(large))).otherwise(c)


_WITH_EXPONENT = r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)\z"


def leading_date(col: ColumnOrName) -> Column:
    """The ``yyyy-mm-dd`` date at the start of a text, whatever follows; else null."""
    digits = F.regexp_extract(to_col(col), r"^[0-9]{4}-[0-9]{2}-[0-9]{2}", 0)
    return F.nullif(digits, F.lit("")).try_cast("date")


def json_object(*cols: ColumnOrName) -> Column:
    """The given columns as one JSON object text, in column order.

    Null members are left out, as Spark's ``to_json`` does.
    """
    return F.to_json(F.struct(*[to_col(c) for c in cols]))
