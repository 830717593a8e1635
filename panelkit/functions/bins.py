"""Binning of a measure into labelled, half-open ranges for choropleth maps.

A :class:`BinSpec` holds the edges of a scale. Labels are built from the
edges as written (``0.5-1``, not ``0.5-1.0``), and :meth:`BinSpec.label`
compiles the scale into one chained ``CASE WHEN`` expression, so binning
stays inside whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

MISSING_LABEL = "missing data"
MISSING_COLOR = "#d3d3d3"


def format_edge(edge) -> str:
    """Text of an edge as written: integral values without a decimal part."""
    if isinstance(edge, str):
        return edge
    value = float(edge)
    return str(int(value)) if value.is_integer() else repr(value)


def shades(color: str, n: int) -> list[str]:
    """``n`` colours from nearly white to the given ``#rrggbb``, in even steps."""
    full = [int(color[i:i + 2], 16) for i in (1, 3, 5)]
    return ["#" + "".join(f"{round(255 + (c - 255) * (k + 1) / n):02x}" for c in full) for k in range(n)]


@dataclass(frozen=True)
class Ramp:
    """The darkest colours of a scale: for values above zero and for values below it."""

    rise: str
    fall: str = "#08306b"


@dataclass(frozen=True)
class BinSpec:
    """Edges of a scale and how its labels are written.

    ``percent`` writes labels as ``lo%-hi%``. A value below the first edge
    gets ``<first`` by default; ``underflow="top"`` gives it the top label
    instead, as an older dashboard did.
    """

    edges: tuple
    percent: bool = False
    underflow: str = "below"
    missing_label: str = field(default=MISSING_LABEL)

    def _fmt(self, edge) -> str:
        return format_edge(edge) + ("%" if self.percent else "")

    def pairs(self) -> list[tuple[float, float, str]]:
        """Adjacent edge pairs that can match (``lo < hi``) with their labels."""
        out = []
        for lo, hi in zip(self.edges, self.edges[1:]):
            if float(lo) < float(hi):
                out.append((float(lo), float(hi), f"{self._fmt(lo)}-{self._fmt(hi)}"))
        return out

    @property
    def overflow_label(self) -> str:
        return f"{self._fmt(self.edges[-1])}+"

    @property
    def underflow_label(self) -> str:
        return self.overflow_label if self.underflow == "top" else f"<{self._fmt(self.edges[0])}"

    def labels(self) -> list[str]:
        """Every label in legend order: missing, underflow, the bins, overflow."""
        out = [self.missing_label]
        if self.underflow != "top":
            out.append(self.underflow_label)
        out += [label for _, _, label in self.pairs()]
        out.append(self.overflow_label)
        return out

    def label(self, value) -> Column:
        """Label expression: first pair with ``lo <= v < hi``, else under- or overflow.

        NaN counts as missing, since Spark orders NaN above every number.
        """
        v = F.col(value) if isinstance(value, str) else value
        expr = F.when(v.isNull() | F.isnan(v), F.lit(self.missing_label))
        for lo, hi, text in self.pairs():
            expr = expr.when((v >= F.lit(lo)) & (v < F.lit(hi)), F.lit(text))
        expr = expr.when(v < F.lit(float(self.edges[0])), F.lit(self.underflow_label))
        return expr.otherwise(F.lit(self.overflow_label))

    def colors(self, ramp: Ramp) -> dict[str, str]:
        """A colour for every label: grey without data, else lighter near zero and darker away from it.

        Labels of negative ranges use the ramp's second colour, so a rise and a fall never look alike.
        """
        below = [self.underflow_label] if self.underflow != "top" else []
        below += [text for _, hi, text in self.pairs() if hi <= 0]
        above = [text for text in self.labels()[1:] if text not in below]
        return {self.missing_label: MISSING_COLOR,
                **dict(zip(below, reversed(shades(ramp.fall, len(below))))), **dict(zip(above, shades(ramp.rise, len(above))))}

    def legend(self, label, colors: dict[str, str] | None = None) -> dict[str, Column]:
        """Legend position (1-based) and, if a palette is given, colour of a label."""
        lab = F.col(label) if isinstance(label, str) else label
        order = self.labels()
        positions = F.create_map(*[x for i, name in enumerate(order, 1) for x in (F.lit(name), F.lit(i))])
        out = {"legend_position": F.try_element_at(positions, lab)}
        if colors:
            palette = F.create_map(*[x for name, color in colors.items() for x in (F.lit(name), F.lit(color))])
            out["color"] = F.try_element_at(palette, lab)
        return out


# Edges of the dashboard's eight map scales, as published with the dashboard.
NEW_CASES_PER_MILLION = BinSpec((0, 10, 50, 100, 200, 500, 1000, 2000, 5000))
CUMULATIVE_CASES_PER_MILLION = BinSpec((0, 100, 300, 1000, 3000, 10000, 30000, 100000, 300000, 1000000))
WEEKLY_GROWTH_CASES = BinSpec((-200, -100, -50, -20, 0, 20, 50, 50, 100, 200), percent=True)
CUMULATIVE_DEATHS_PER_MILLION = BinSpec((0, 10, 1000, 2000, 3000, 4000, 5000))
NEW_DEATHS_PER_MILLION = BinSpec((0, 0.1, 0.2, 0.5, 1, 2, 5, 10, 20, 50))
WEEKLY_GROWTH_DEATHS = BinSpec((-50, -25, -10, 0, 10, 25, 50, 100), percent=True)
NEW_DOSES_PER_HUNDRED = BinSpec((0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1))
CUMULATIVE_DOSES_PER_HUNDRED = BinSpec((0, 50, 100, 150, 200, 250, 300))

PRESETS = {
    "New_cases_per_million": NEW_CASES_PER_MILLION,
    "Cumulative_cases_per_million": CUMULATIVE_CASES_PER_MILLION,
    "Weekly_pct_growth_cases": WEEKLY_GROWTH_CASES,
    "Cumulative_deaths_per_million": CUMULATIVE_DEATHS_PER_MILLION,
    "New_deaths_per_million": NEW_DEATHS_PER_MILLION,
    "Weekly_pct_growth_deaths": WEEKLY_GROWTH_DEATHS,
    "new_vaccine_doses_administered_per_hundred": NEW_DOSES_PER_HUNDRED,
    "cumulative_vaccine_doses_administered_per_hundred": CUMULATIVE_DOSES_PER_HUNDRED,
}

# Cases and deaths are drawn in red, vaccinations in green.
RAMPS = {measure: Ramp("#00441b" if "vaccine" in measure else "#67000d") for measure in PRESETS}
