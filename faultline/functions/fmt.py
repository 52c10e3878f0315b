"""Number texts for alert messages.

Messages print numbers as the shortest decimal that reads back as the same
double, with at least one fractional digit and never an exponent (10 -> 10.0,
0.0001 -> 0.0001). Spark's own text uses an exponent outside [1e-3, 1e7), so
such values are written out digit by digit.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from faultline.functions.json import col_of


def plain_number(value: Column | str) -> Column:
    text = col_of(value).cast("double").cast("string")
    parts = r"^(-?)(\d)\.(\d+)E(-?\d+)$"
    sign, exponent = F.regexp_extract(text, parts, 1), F.regexp_extract(text, parts, 4).try_cast("int")
    digits = F.regexp_replace(F.concat(F.regexp_extract(text, parts, 2), F.regexp_extract(text, parts, 3)), "0+$", "")
    large = F.concat(F.rpad(F.substring(digits, F.lit(1), exponent + 1), exponent + 1, F.lit("0")), F.lit("."),
                     F.coalesce(F.nullif(F.substring(digits, exponent + 2, F.length(digits)), F.lit("")), F.lit("0")))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    return F.when(text.contains("E"), F.concat(sign, F.when(exponent < 0, small).otherwise(large))).otherwise(text)
