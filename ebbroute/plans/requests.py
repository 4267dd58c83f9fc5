"""Parsing and validation of the seven arguments of an evacuation run."""

from __future__ import annotations

import math
import re
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ebbroute.functions.geometry import BoundingBox

# These regexes behave the same in Python and Spark.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = " *[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)? *"
_OUTPUT_NAME_PATTERN = "[A-Za-z0-9_-]{1,100}"


class BadRequest(ValueError):
    """Raised when a run argument is missing or malformed."""


@dataclass(frozen=True)
class RunRequest:
    """Run parameters: sea level rise in metres, map extract, sample bounds and output name."""

    sea_level: int
    dataset: str
    box: BoundingBox
    output_name: str

    @classmethod
    def parse(cls, arguments: Sequence[str]) -> RunRequest:
        """Parse sea level, dataset, four bounding box coordinates and output name from strings."""
        if len(arguments) != 7:
            raise BadRequest(f"A run takes seven arguments, not {len(arguments)}.")
        sea_level, dataset, *bounds, output_name = arguments
        if (
            not re.fullmatch(_INTEGER_PATTERN, sea_level)
            or not -(2**31) <= int(sea_level) < 2**31
        ):
            raise BadRequest(f"The sea level must be an integer, not {sea_level!r}.")
        for bound in bounds:
            if not re.fullmatch(_DECIMAL_PATTERN, bound) or not math.isfinite(
                float(bound)
            ):
                raise BadRequest(
                    f"A bound of the box must be a decimal number, not {bound!r}."
                )
        if not re.fullmatch(_OUTPUT_NAME_PATTERN, output_name):
            raise BadRequest(
                "The output name must be 1 to 100 letters, digits, underscores or hyphens, "
                f"not {output_name!r}."
            )
        return cls(
            int(sea_level), dataset, BoundingBox(*map(float, bounds)), output_name
        )


def validate_requests(requests: DataFrame, datasets: Collection[str]) -> DataFrame:
    """Cast raw string arguments and add `problem`: each row's first validation error, or null."""

    def match_or_null(name: str, pattern: str) -> Column:
        return when(col(name).rlike(rf"\A{pattern}\z"), col(name))

    sea_level = match_or_null("sea_level", _INTEGER_PATTERN).try_cast("int")
    bounds = {
        name: match_or_null(name, _DECIMAL_PATTERN).try_cast("double")
        for name in BoundingBox._fields
    }
    all_finite = reduce(
        lambda a, b: a & b, (F.abs(bound) < math.inf for bound in bounds.values())
    )
    error_code = (
        when(sea_level.isNull(), "bad_sea_level")
        .when(~col("dataset").isin(*datasets).eqNullSafe(True), "bad_dataset")
        .when(~all_finite.eqNullSafe(True), "bad_box")
        .when(match_or_null("output_name", _OUTPUT_NAME_PATTERN).isNull(), "bad_output")
    )
    return requests.withColumns(
        {"sea_level": sea_level, **bounds, "problem": error_code}
    )
