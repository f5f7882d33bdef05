"""Quality rules as data and the single-projection rule applier.

A rule is an id, a description, a row predicate and optional repairs. Applying
rules appends the ids of failed rules to ``qa_flags`` in rule order and removes
no row. A comparison with a missing value does not fire unless the rule says so.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from monsoon.config import DEFAULT_CONFIG, Config
from monsoon.functions.flags import any_true, empty_flags, labels_where
from monsoon.functions.parsing import trim_space
from monsoon.schemas import AIR_MEASURES

# Ids of the built-in rules.
W_NEG, W_BOUND_PRES, W_BOUND_TEMP, W_BOUND_WDIR, W_CALM = (
    "W-NEG-1",
    "W-BOUND-3",
    "W-BOUND-1",
    "W-BOUND-2",
    "W-LOGIC-1",
)
AQ_NEG, AQ_PM, AQ_NIGHT_UV = "AQ-NEG-1", "AQ-LOGIC-1", "AQ-LOGIC-2"
DTYPE, MISSING, DUPLICATE, TIMEZONE, GAP = "DTYPE-1", "MISSING-1", "GEN-DUP-1", "GEN-TZ-1", "GEN-GAP-1"


@dataclass(frozen=True)
class Rule:
    """A quality rule.

    ``predicate`` builds the failing condition; ``None`` marks a rule that is
    counted from another table (the gap rule) and flags no row. ``repairs`` maps a
    column to the value it takes on flagged rows; repairs run in rule order, so a
    later rule overrides an earlier one.
    """

    id: str
    description: str
    predicate: Callable[[], Column] | None
    repairs: tuple[tuple[str, Callable[[], Column]], ...] = field(default=())


def any_of(conds) -> Column:
    """Logical OR of conditions; a null condition counts as false."""
    out = F.coalesce(conds[0], F.lit(False))
    for cond in conds[1:]:
        out = out | F.coalesce(cond, F.lit(False))
    return out


def _null() -> Column:
    return F.lit(None).cast("double")


def weather_specific_rules(cfg: Config = DEFAULT_CONFIG) -> list[Rule]:
    """Weather range and logic rules, in the order they are applied."""
    c = F.col
    return [
        Rule(W_NEG, "precipitation or wind speed below zero",
             lambda: (c("prcp") < 0) | (c("wspd") < 0),
             (("prcp", _null), ("wspd", _null))),
        Rule(W_BOUND_PRES, f"pressure outside {cfg.pres_lo:g} to {cfg.pres_hi:g} hPa",
             lambda: (c("pres") < cfg.pres_lo) | (c("pres") > cfg.pres_hi)),
        Rule(W_BOUND_TEMP, f"temperature outside {cfg.temp_lo:g} to {cfg.temp_hi:g} °C",
             lambda: (c("temp") < cfg.temp_lo) | (c("temp") > cfg.temp_hi),
             (("temp", _null),)),
        Rule(W_BOUND_WDIR, f"wind direction outside {cfg.wdir_lo:g} to {cfg.wdir_hi:g} degrees",
             lambda: (c("wdir") < cfg.wdir_lo) | (c("wdir") > cfg.wdir_hi),
             (("wdir", _null),)),
        # A missing direction on a calm hour fails too: null is "not 0".
        Rule(W_CALM, "calm wind that reports a direction other than 0, or none",
             lambda: (c("wspd") == 0) & ~c("wdir").eqNullSafe(0),
             (("wdir", lambda: F.lit(0.0)),)),
    ]


def air_specific_rules(cfg: Config = DEFAULT_CONFIG) -> list[Rule]:
    """Air-quality sign and logic rules, in the order they are applied."""
    c = F.col
    hour = F.hour(c("time"))
    return [
        Rule(AQ_NEG, "an air-quality measure below zero",
             lambda: any_of([c(m) < 0 for m in AIR_MEASURES]),
             tuple((m, _null) for m in AIR_MEASURES)),
        Rule(AQ_PM, "PM2.5 above PM10",
             lambda: c("pm2_5") > c("pm10"),
             (("pm10", _null), ("pm2_5", _null))),
        Rule(AQ_NIGHT_UV, f"UV index above {cfg.uv_threshold:g} at night",
             lambda: ((hour >= cfg.night_start) | (hour <= cfg.night_end)) & (c("uv_index") > cfg.uv_threshold),
             (("uv_index", lambda: F.lit(0.0)),)),
    ]


def general_rules(cfg: Config = DEFAULT_CONFIG) -> list[Rule]:
    """Rules shared by both sources; the parsed frame supplies ``_missing`` and ``_non_numeric``.

    ``first_src_seq`` must hold the smallest ``src_seq`` of the row's station hour.
    """
    c = F.col
    return [
        Rule(DTYPE, "a measure text that is not a number", lambda: any_true(c("_non_numeric"), 5)),
        Rule(MISSING, "a missing measure", lambda: any_true(c("_missing"), 5)),
        Rule(DUPLICATE, "a later arrival of a station hour already received",
             lambda: c("src_seq") > c("first_src_seq")),
        Rule(TIMEZONE, f"a timestamp not sent with the {cfg.local_offset} offset",
             lambda: F.coalesce(~trim_space(c("time_text")).endswith(cfg.local_offset), F.lit(True))),
        Rule(GAP, "an hour of the audit period without any reading", None),
    ]


def rule_sets(cfg: Config = DEFAULT_CONFIG) -> dict[str, tuple[str, list[Rule]]]:
    """Named rule sets and the source each one runs on."""
    return {
        "weather_specific": ("weather", weather_specific_rules(cfg)),
        "weather_general": ("weather", general_rules(cfg)),
        "air_quality_specific": ("air", air_specific_rules(cfg)),
        "air_quality_general": ("air", general_rules(cfg)),
    }


def source_rules(source: str, cfg: Config = DEFAULT_CONFIG) -> list[Rule]:
    """All rules of a source in application order: specific rules, then general ones."""
    specific = weather_specific_rules(cfg) if source == "weather" else air_specific_rules(cfg)
    return specific + general_rules(cfg)


def rule_hit(rule: Rule) -> Column:
    """The rule's predicate with a missing comparison read as 'passes'."""
    return F.coalesce(rule.predicate(), F.lit(False))


def apply_rules(df: DataFrame, rules: Sequence[Rule], flags_col: str = "qa_flags") -> DataFrame:
    """Append the ids of failed rules to ``flags_col`` in one projection; rows are kept."""
    row_rules = [r for r in rules if r.predicate is not None]
    hits = labels_where([(rule_hit(r), r.id) for r in row_rules])
    existing = F.coalesce(F.col(flags_col), empty_flags()) if flags_col in df.columns else empty_flags()
    return df.withColumn(flags_col, F.concat(existing, hits))


def apply_repairs(df: DataFrame, rules: Sequence[Rule], flags_col: str = "qa_flags") -> DataFrame:
    """Blank or correct values of flagged rows, rule by rule, driven by the flags.

    Repairs are folded into one expression per column, later rules taking
    precedence, and applied in a single projection.
    """
    exprs: dict[str, Column] = {}
    for r in rules:
        for col, value in r.repairs:
            current = exprs.get(col, F.col(col))
            exprs[col] = F.when(F.array_contains(F.col(flags_col), r.id), value()).otherwise(current)
    return df.withColumns(exprs) if exprs else df
