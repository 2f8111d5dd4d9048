"""Small builders for the reference SQL kept beside each job (DuckDB dialect)."""

from __future__ import annotations

from freshet.functions.telemetry import FEATURES, STEP_ORDER


def minmax_select(table: str, alias: str = "st") -> str:
    """One-row statistics: lo_<f> and hi_<f> for every telemetry feature of ``table``."""
    parts = [f"min({f}) AS lo_{f}, max({f}) AS hi_{f}" for f in FEATURES]
    return f"SELECT {', '.join(parts)} FROM {table}"


def scaled(f: str, src: str = "d", st: str = "st") -> str:
    """``(x - min) / (max - min)``, 0 for a constant feature, null for a null value."""
    x, lo, hi = f"{src}.{f}", f"{st}.lo_{f}", f"{st}.hi_{f}"
    return f"CASE WHEN {x} IS NULL THEN NULL WHEN {hi} = {lo} THEN 0.0 ELSE ({x} - {lo}) / ({hi} - {lo}) END"


def scaled_columns(src: str = "d", st: str = "st") -> str:
    return ", ".join(f"{scaled(f, src, st)} AS {f}" for f in FEATURES)


def step_array(src: str = "") -> str:
    """One window step as FLOAT[]: settings, raw cycle, sensors."""
    p = f"{src}." if src else ""
    return "[" + ", ".join(f"{p}{c}" for c in STEP_ORDER) + "]::FLOAT[]"


def tiebreak_order() -> str:
    """Cycle, then every feature, nulls first: the order of readings within a unit."""
    return "cycle, " + ", ".join(f"{f} NULLS FIRST" for f in FEATURES)
