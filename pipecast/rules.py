"""Business rules of the forecast, as one frozen value passed to every operator.

Operators embed these numbers as literals, so Catalyst folds them into the
generated code; changing a rule means passing another ``Rules`` value, never
mutating global state.
"""

from __future__ import annotations

import datetime as _dt
import warnings
from dataclasses import dataclass, field

# Business units the forecast models (anything else is not forecastable).
BUSINESS_UNITS = ("ICT", "FCT", "IAT", "REP", "SWD")

# Units billed as ICT: an advance (INICIO) plus the rest at SAT, or one Final invoice.
SINGLE_INVOICE_UNITS = ("ICT", "REP")

# Stage labels and their order inside one opportunity.
STAGES = ("INICIO", "DR", "FAT", "SAT", "Final")
STAGE_ORDER = {name: i for i, name in enumerate(STAGES)}

# Company of a line, read from the prefix of its region.
COMPANY_BY_REGION_PREFIX = (("US", "LLC"), ("MX", "SAPI"))
UNCLASSIFIED_COMPANY = "Sin Clasificar"

# Arrow glyphs that spreadsheet exports append to sorted column and cell texts.
FUNNEL_ARROWS = "↑↓→←"
BACKLOG_ARROWS = "↑↓→←⬆⬇➡⬅"
HEADER_ARROWS = "↑↓→←▲▼►◄"

CONTABLE = "Contable"
FINANCIERA = "Financiera"
BILLING_TYPES = (CONTABLE, FINANCIERA)

DEFAULT_AS_OF = _dt.datetime(2025, 11, 25, 0, 0, 0)


@dataclass(frozen=True)
class Rules:
    """Forecast parameters.

    ``amount_bands`` maps an amount range [lo, hi) to the lead time in weeks
    assumed when neither the line nor the client history gives one.
    """

    min_lead_time: float = 4.0
    inicio_pct: float = 0.30
    dr_pct: float = 0.30
    fat_pct: float = 0.30
    sat_pct: float = 0.10
    # With an advance, SAT takes sat_pct / pia_sat_base of the remainder.
    pia_sat_base: float = 0.70
    factor_60: float = 0.60
    factor_default: float = 0.40
    factor_tolerance: float = 0.01
    dr_days: int = 30
    sat_days: int = 30
    default_terms: str = "NET 30"
    default_lead_time: float = 8.0
    amount_bands: tuple = field(
        default=(
            (0.0, 50_000.0, 6.0),
            (50_000.0, 200_000.0, 10.0),
            (200_000.0, 500_000.0, 16.0),
            (500_000.0, float("inf"), 24.0),
        )
    )
    band_lead_time_fallback: float = 8.0
    # History rows whose amount lies within [low, high] x the line's amount count
    # as evidence for the line's lead time.
    history_band_low: float = 0.5
    history_band_high: float = 1.5
    low_probability_threshold: float = 0.60
    max_upload_bytes: int = 50 * 1024 * 1024
    upload_suffix: str = ".xlsx"

    def check(self) -> list[str]:
        """Warnings about rule values that are allowed but suspicious."""
        out = []
        total = self.inicio_pct + self.dr_pct + self.fat_pct + self.sat_pct
        if abs(total - 1.0) > 0.01:
            out.append(f"stage percentages add up to {total:.2%}, not 100%")
        return out

    def warn(self) -> None:
        for message in self.check():
            warnings.warn(message, stacklevel=2)


DEFAULT_RULES = Rules()
