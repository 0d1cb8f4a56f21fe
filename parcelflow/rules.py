"""Business rules as configuration.

Account classes, cut-off times, holidays, zones, keywords and pay tables are
parameters of the operators, never constants buried in them. The defaults
below are demo values matching the bundled sample tables; a deployment
passes its own :class:`Rules`.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import date


@dataclass(frozen=True)
class AccountRules:
    """Shipper account codes (``shipper_accounts.account_number``) by role."""

    internal: frozenset[str] = frozenset({"INT001"})
    partner: frozenset[str] = frozenset({"PTN220"})
    mistaken: frozenset[str] = frozenset({"ZS0000"})
    linehaul: frozenset[str] = frozenset({"LHX900"})
    monthly: frozenset[str] = frozenset({"MON055"})
    # Accounts whose operational class ignores the charged amount.
    revenue_exempt: frozenset[str] = frozenset({"PKP001", "SIG410"})
    # Every delivery of these accounts is a stop of its own.
    always_a_stop: frozenset[str] = frozenset({"STT123"})
    # Deliveries of this account never count as stops.
    zero_stop: str = "ZS0000"
    # Parcels of these accounts are numbered per address and day; the third on is discounted.
    consolidation: frozenset[str] = frozenset({"CNS777"})
    # Signature-required accounts: time since the previous scan is deducted.
    signature: frozenset[str] = frozenset({"SIG410"})
    # Accounts whose delivered stops pay the premium rate.
    premium: frozenset[str] = frozenset({"PHX300"})
    # Pickup-desk accounts, reported separately from payroll.
    pickup: frozenset[str] = frozenset({"PKP001"})
    # Accounts whose parcels are left out of the piece-pay detail.
    detail_excluded: frozenset[str] = frozenset({"INT001", "PTN220", "LHX900", "MON055", "PKP001"})
    # Possession is taken on the order date for these accounts.
    order_date_possession: frozenset[str] = frozenset({"MON055"})
    # Two extra transit days.
    slow: frozenset[str] = frozenset({"LHX900"})
    # Customer-name prefix of priority shippers whose STAT services pay the premium stop rate.
    priority_name_prefix: str = "STATCARE"


@dataclass(frozen=True)
class ServiceRules:
    """Service-level rules keyed on the upper-cased service name."""

    # Delivery cut-off time of day per service.
    cutoffs: tuple[tuple[str, str], ...] = (
        ("SAME DAY", "17:00:00"),
        ("NEXT DAY", "12:00:00"),
        ("SCHEDULED 10AM", "10:00:00"),
        ("SCHEDULED 12PM", "12:00:00"),
        ("STAT RUSH", "14:00:00"),
    )
    # Ordered customer overrides: (customer-name substring, services, time); first match wins.
    overrides: tuple[tuple[str, frozenset[str], str], ...] = ()
    default_cutoff: str = "23:59:59"
    # Services that are not deliveries, and returns.
    non_delivery: frozenset[str] = frozenset({"PICKUP ONLY"})
    returns: frozenset[str] = frozenset({"RTS", "RETURN TO SENDER"})
    # A delivery of this service is never a stop of its own.
    zero_stop_service: str = "STEM"
    # Services whose name marks priority work.
    stat_marker: str = "STAT"


@dataclass(frozen=True)
class CalendarRules:
    """Holidays and the business-day search horizon."""

    holidays: tuple[date, ...] = (
        date(2026, 1, 1),
        date(2026, 1, 19),
        date(2026, 2, 16),
        date(2026, 5, 25),
        date(2026, 7, 3),
        date(2026, 9, 7),
    )
    horizon_days: int = 17


@dataclass(frozen=True)
class ZoneRules:
    """Delivery-area time zones: listed ZIP5 codes are Mountain, state AZ is Phoenix, else Pacific."""

    mountain_zips: frozenset[str] = frozenset({"92480", "95180"})


@dataclass(frozen=True)
class SortHubRules:
    """Ordered (keyword, code) pairs for naming the sort hub from a scan note."""

    keywords: tuple[tuple[str, str], ...] = (
        ("sorter", "SRT"),
        ("belt", "BLT"),
        ("dock", "DCK"),
        ("staging", "STG"),
        ("lane", "LNE"),
    )


@dataclass(frozen=True)
class StopRules:
    """Stop counting: scans of one customer at one address within this gap form one stop."""

    merge_window_minutes: int = 20
    consolidation_discount_after: int = 2


@dataclass(frozen=True)
class WorkforceRules:
    """Departments, lag of the directory snapshot and audit thresholds."""

    route_driver_department: str = "55"
    rover_department: str = "20"
    courier_department: str = "10"
    in_scope_departments: frozenset[str] = frozenset({"10", "20", "55"})
    relief_title: str = "Relief Rover Driver"
    snapshot_lag_days: int = 5
    high_hours: float = 14.0
    excessive_hours: float = 20.0
    break_gap_hours: float = 0.5
    stops_without_hours_min: int = 20


@dataclass(frozen=True)
class TransitRules:
    """Terminals and customers that move the possession date or add transit days.

    Terminal names are compared trimmed; customers are account numbers.
    """

    remote_terminals: frozenset[str] = frozenset({"HRB Terminal", "MSA Terminal"})
    remote_customers: frozenset[str] = frozenset({"RTX014", "SIG410"})
    # ZIP3 areas of remote deliveries that get one more transit day.
    remote_zip3: frozenset[str] = frozenset({"939", "959"})
    same_day_terminal: str = "NVA Terminal"
    # Hub arrivals at the same-day terminal inside this time-of-day window keep the hub date.
    same_day_window: tuple[str, str] = ("17:00:00", "23:59:00")
    late_sort_terminals: frozenset[str] = frozenset({"BRK Terminal", "CDR Terminal"})
    priority_customers: frozenset[str] = frozenset({"PHX300", "STT123"})
    # Hub arrival from this hour keeps the hub date; sorts from late_sort_hour or before early_sort_hour are late.
    evening_hour: int = 17
    late_sort_hour: int = 21
    early_sort_hour: int = 4


@dataclass(frozen=True)
class Tier:
    """What stops per hour from ``floor`` up to ``ceiling`` add to a department's hourly base rate, and their earnings code.

    The top tier has no ceiling.
    """

    department: str
    floor: float
    ceiling: float | None
    increment: float
    earnings_code: int | None


@dataclass(frozen=True)
class PayRules:
    """Piece-rate and productivity pay; ``sources.delivery_rules`` reads them from the table of rules."""

    # Per-stop rate by hub code (the first three characters of a driver code); unlisted hubs pay 0, which means by the hour.
    hub_stop_rates: tuple[tuple[str, float], ...] = ()
    # Daily supplement by route or whole hub, added to per-stop day pay of drivers holding that code.
    route_supplements: tuple[tuple[str, float], ...] = ()
    tiers: tuple[Tier, ...] = ()
    # Reported hub and region of each hub code for route KPIs.
    reported_hubs: tuple[tuple[str, str], ...] = ()
    hub_regions: tuple[tuple[str, str], ...] = ()

    @property
    def per_stop_hubs(self) -> frozenset[str]:
        """Hubs whose route drivers are paid per stop."""
        return frozenset(hub for hub, rate in self.hub_stop_rates if rate > 0)


@dataclass(frozen=True)
class ReviewRules:
    """Audit thresholds and how error rows are routed to review groups."""

    # Hub codes reviewed by each group.
    review_groups: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("North", ("KDR", "LNW", "SNT")),
        ("South", ("CDR", "HRB", "RDG", "TEM")),
    )
    # Hub code of terminated or terminal staff that never get an end-of-shift audit.
    terminal_hub: str = "TERM"
    # End-of-shift audit: idle time allowed after the last activity, the minimum change worth
    # reporting and the change above which it must be fixed, in hours.
    idle_allowance_hours: float = 1 / 12
    min_change_hours: float = 0.1
    must_fix_hours: float = 1.0
    min_stops: int = 10


@dataclass(frozen=True)
class Rules:
    """All rule groups; ``Rules()`` gives the demo configuration."""

    accounts: AccountRules = field(default_factory=AccountRules)
    services: ServiceRules = field(default_factory=ServiceRules)
    calendar: CalendarRules = field(default_factory=CalendarRules)
    zones: ZoneRules = field(default_factory=ZoneRules)
    sort_hubs: SortHubRules = field(default_factory=SortHubRules)
    stops: StopRules = field(default_factory=StopRules)
    workforce: WorkforceRules = field(default_factory=WorkforceRules)
    transit: TransitRules = field(default_factory=TransitRules)
    pay: PayRules = field(default_factory=PayRules)
    review: ReviewRules = field(default_factory=ReviewRules)


DEFAULT_RULES = Rules()
