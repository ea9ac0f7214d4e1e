"""Standardisation fitted on training rows.

A fitted scaler is a handful of numbers (mean and scale per column), so it
is brought to the driver once and applied as literals: no join, and the
same numbers are stored with the models for serving and inversion.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Scaler:
    """Per-column mean and scale (population deviation, 1 when it is 0)."""

    columns: list[str]
    mean: dict[str, float]
    scale: dict[str, float]
    n: int
    extra: dict = field(default_factory=dict)

    def transform(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        cols = list(columns) if columns is not None else self.columns
        return df.withColumns({c: (F.col(c).cast("double") - F.lit(self.mean[c])) / F.lit(self.scale[c])
                               for c in cols})

    def scaled(self, c: str) -> Column:
        return (F.col(c).cast("double") - F.lit(self.mean[c])) / F.lit(self.scale[c])

    def inverse(self, value: Column, column: str) -> Column:
        """Back to original units: ``value * scale + mean``."""
        return value * F.lit(self.scale[column]) + F.lit(self.mean[column])

    def inverse_deviation(self, value: Column, column: str) -> Column:
        """A scaled deviation back to original units: ``value * scale``."""
        return value * F.lit(self.scale[column])

    def to_rows(self) -> list[tuple[str, float, float, int]]:
        return [(c, self.mean[c], self.scale[c], self.n) for c in self.columns]

    def to_json(self) -> str:
        return json.dumps({"columns": self.columns, "mean": self.mean, "scale": self.scale, "n": self.n,
                           **self.extra})

    @classmethod
    def from_json(cls, text: str) -> "Scaler":
        d = json.loads(text)
        extra = {k: v for k, v in d.items() if k not in ("columns", "mean", "scale", "n")}
        return cls(d["columns"], d["mean"], d["scale"], d["n"], extra)


def fit_scaler(df: DataFrame, columns: Sequence[str]) -> Scaler:
    """Mean and population deviation of each column in one aggregation."""
    cols = list(columns)
    r = df.agg(F.count(F.lit(1)).alias("n"),
               *[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
               *[F.stddev_pop(F.col(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)]).first()
    mean = {c: float(r[f"m{i}"]) if r[f"m{i}"] is not None else 0.0 for i, c in enumerate(cols)}
    scale = {}
    for i, c in enumerate(cols):
        s = r[f"s{i}"]
        scale[c] = float(s) if s not in (None, 0.0) else 1.0
    return Scaler(cols, mean, scale, int(r["n"]))
