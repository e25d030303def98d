"""Parsing numeric points from text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# a number is an optional minus sign, ASCII digits, and optionally a point and digits
NUMBER = r"-?[0-9]+(?:\.[0-9]+)?"
# two numbers separated by one comma with optional spaces around it, or by spaces;
# spaces and tabs may surround the whole line
POINT_2D = rf"^[ \t]*({NUMBER})(?: *, *| +)({NUMBER})[ \t]*\z"


def parse_points(lines: DataFrame, id_col: str = "point_id", line_col: str = "line") -> tuple[DataFrame, DataFrame]:
    """Split point lines into ``(id, features array<double>)`` and rejected ``(id, line)``.

    Coordinates are the exact decimals rounded to the nearest double.
    """
    line = F.col(line_col)
    # a valid number is never empty, so an empty first group means no match
    first = F.regexp_extract(line, POINT_2D, 1)
    ok = F.coalesce(first != F.lit(""), F.lit(False))
    x = first.cast("double")
    y = F.regexp_extract(line, POINT_2D, 2).cast("double")
    points = lines.where(ok).select(id_col, F.array(x, y).alias("features"))
    rejected = lines.where(~ok).select(id_col, line_col)
    return points, rejected
