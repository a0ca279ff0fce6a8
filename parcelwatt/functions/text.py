"""Strict parsing of raw text fields.

The parsers take and return SQL expression strings rather than columns: an export has hundreds of
fields, and one ``selectExpr`` is much faster to build than thousands of ``Column`` calls.
"""

from pyspark.sql import Column
from pyspark.sql.functions import array_join, col, concat, expr, lit

# An optional sign, digits and an optional fractional part. More than 308 significant digits
# before the decimal point would overflow a double.
_NUMBER_PATTERN = r"^[+-]?(?=[0-9])0*+[0-9]{0,308}+(\.[0-9]+)?\z"


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, allowing dots, spaces and leading digits."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def trim_sql(text: str) -> str:
    """Return SQL that trims spaces and tabs from ``text``. Plain ``trim`` is much faster, so it runs first."""
    return f"btrim(trim({text}), ' \\t')"


def parse_number_sql(text: str, sql_type: str) -> str:
    """Return SQL that parses ``text`` as a number, or null on invalid input or overflow. Integer types truncate."""
    number_sql = text if sql_type == "double" else f"substring_index({text}, '.', 1)"
    return f"IF({text} RLIKE {literal(_NUMBER_PATTERN)}, try_cast({number_sql} AS {sql_type}), NULL)"


def clean_amount_sql(text: str) -> str:
    """Return SQL that removes the minus sign that exports embed in an amount's zero padding."""
    return f"replace({text}, '00-', '')"


def is_blank(column: str) -> Column:
    """Return whether the value is empty or contains only spaces and tabs."""
    return expr(f"trim(LEADING ' \\t' FROM {quoted(column)}) = ''")


def format_array(column: str) -> Column:
    """Format an array as a string such as ``[1, null, 3]``. A null array stays null."""
    elements = array_join(col(column).cast("array<string>"), ", ", "null")
    return concat(lit("["), elements, lit("]"))
