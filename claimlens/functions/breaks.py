"""Round-number class breaks for a choropleth map.

The step is a 1, 2, 5 or 10 multiple of a power of ten chosen from the range divided into the
requested number of cells; classes are closed on the right and the first class also holds its
lower end.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class RoundBreaks:
    start: float
    stop: float
    step: float

    @classmethod
    def covering(cls, lo: float, hi: float, cells: int = 7) -> "RoundBreaks":
        if hi == lo:
            return cls(lo, hi, 0.0)
        cell = (hi - lo) / cells
        base = 10.0 ** math.floor(math.log10(cell))
        ratio = cell / base
        if ratio <= 1.4:
            unit = 1
        elif ratio <= 2.8:
            unit = 2
        elif ratio <= 7:
            unit = 5
        else:
            unit = 10
        step = base * unit
        return cls(math.floor(lo / step) * step, math.ceil(hi / step) * step, step)

    def bounds(self, value: str | Column) -> tuple[Column, Column]:
        """Lower and upper break of the class holding each value."""
        v = (F.col(value) if isinstance(value, str) else value).cast("double")
        if self.step == 0.0:
            return F.lit(self.start), F.lit(self.start)
        k = F.ceil(v / F.lit(self.step))
        at_start = v <= F.lit(self.start)
        upper = F.when(at_start, F.lit(self.start + self.step)).otherwise(k * F.lit(self.step))
        lower = F.when(at_start, F.lit(self.start)).otherwise((k - 1) * F.lit(self.step))
        return lower.cast("double"), upper.cast("double")
