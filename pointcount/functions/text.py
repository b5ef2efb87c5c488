"""String cleaning, parsing and label formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pointcount.functions.columns import ColumnOrName, as_column

# Unicode whitespace (highest code point U+3000) and the four ASCII separator control characters.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Boolean representations used in the source sheets, in lowercase.
TRUE_STRINGS = ("true", "1", "1.0")
FALSE_STRINGS = ("false", "0", "0.0")


def strip(column: ColumnOrName) -> Column:
    """Remove all leading and trailing whitespace; Spark's ``trim`` only removes plain spaces."""
    return F.btrim(column, F.lit(WHITESPACE))


def parse_flag(column: ColumnOrName) -> Column:
    """Parse true/false/1/0 as a boolean. Null and NaN become null; other values fail the job."""
    text = F.lower(as_column(column).cast("string"))
    return (
        F.when(text.isin(*TRUE_STRINGS), True)
        .when(text.isin(*FALSE_STRINGS), False)
        .when(text != "nan", F.raise_error(F.concat(F.lit("Not a flag: "), text)))
    )


def group_label(name: ColumnOrName, group: ColumnOrName) -> Column:
    """Build a label from a name and the first letter of its group, such as ``ABCD (F)``."""
    return F.concat(name, F.lit(" ("), F.substring(group, 1, 1), F.lit(")"))
