"""Job settings and their defaults, parsed from a single TOML file."""

import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, fields, replace
from datetime import date
from decimal import Decimal

Number = int | float | Decimal


@dataclass(frozen=True)
class Folders:
    """Input and output folders for the jobs, and the file format of the stored layers."""

    raw: str | None = None
    cleansed: str | None = None
    analytics: str | None = None
    reports: str | None = None
    logs: str | None = None
    tables: str | None = None
    warehouse: str | None = None
    layer_format: str = "parquet"

    def including(self, *required: str) -> "Folders":
        """Return ``self``, raising ``ValueError`` if any required folder is not configured."""
        if missing := [name for name in required if not getattr(self, name)]:
            raise ValueError(f"Invalid settings: no folder for {', '.join(missing)}")
        return self


@dataclass(frozen=True)
class Warehouse:
    """The catalog schema of the staging tables, and the as-of date for loads and reports."""

    schema: str = "procurement_staging"
    as_of: date = field(default_factory=date.today)


@dataclass(frozen=True)
class Scope:
    """An item filter by plant, company, purchasing organisation and lookback window in months."""

    company: str
    purchasing_org: str
    plant: str
    as_of: date
    months: int = 12


@dataclass(frozen=True)
class Targets:
    """KPI targets. A rate that misses its target but not its warning level is graded a warning."""

    on_time_pct: Number = 90
    on_time_warning_pct: Number = 75
    match_pct: Number = 95
    match_warning_pct: Number = 85
    blocked_pct: Number = 5
    blocked_warning_pct: Number = 10
    requisition_to_order_days: int = 3
    receipt_to_invoice_days: int = 7


@dataclass(frozen=True)
class Thresholds:
    """Anomaly detection thresholds. Tolerances are fractions, not percentages."""

    price_tolerance: Number = Decimal("0.05")
    price_high_risk_pct: Number = 10
    quantity_tolerance: Number = Decimal("0.10")
    quantity_high_risk_pct: Number = 25
    duplicate_window_days: int = 30
    concentration_pct: Number = 40
    z_score: Number = 3
    approval_limit: Number = 50_000


@dataclass(frozen=True)
class Settings:
    """Settings for all jobs. ``database`` holds the arguments of ``sources.jdbc.Database``."""

    folders: Folders
    targets: Targets
    thresholds: Thresholds
    profiles: Mapping[str, Thresholds]
    warehouse: Warehouse
    scope: Scope | None
    database: Mapping[str, object] = field(repr=False)

    @classmethod
    def from_toml(cls, text: str) -> "Settings":
        """Parse TOML settings. Unknown names raise an error instead of falling back to defaults.

        Each profile overrides the base thresholds, and the scope's ``as_of`` date defaults to the
        warehouse's.
        """
        config = tomllib.loads(text, parse_float=Decimal)
        sections = {
            section.name: config.pop(section.name, {}) for section in fields(cls)
        }
        if config:
            raise ValueError(f"Unknown settings sections: {', '.join(sorted(config))}")
        try:
            thresholds = Thresholds(**sections["thresholds"])
            warehouse = Warehouse(**sections["warehouse"])
            return cls(
                Folders(**sections["folders"]),
                Targets(**sections["targets"]),
                thresholds,
                {
                    name: replace(thresholds, **overrides)
                    for name, overrides in sections["profiles"].items()
                },
                warehouse,
                (
                    Scope(**{"as_of": warehouse.as_of} | sections["scope"])
                    if sections["scope"]
                    else None
                ),
                sections["database"],
            )
        except TypeError as error:
            raise ValueError(f"Invalid settings: {error}") from error
