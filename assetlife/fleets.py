"""Fleet profiles: the configuration specific to each asset type.

Operators take a profile instead of branching on a name, so adding a fleet only requires a new
``Fleet`` instance.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

CANONICAL_ASSET = "Asset_ID"
CANONICAL_TIME = "time"

# Name of the asset ID column in job results.
RESULT_ASSET = "asset_id"


@dataclass(frozen=True)
class Histogram:
    """A sensor stored as the bucket columns ``<prefix>_0``, ``<prefix>_1`` and so on."""

    prefix: str
    buckets: int = 10

    @property
    def columns(self) -> list[str]:
        return [f"{self.prefix}_{bucket}" for bucket in range(self.buckets)]

    @property
    def center(self) -> str:
        """The name of the column that holds the centre of mass."""
        return f"{self.prefix}_hist_com"


@dataclass(frozen=True)
class StudyOutcome:
    """End of life recorded in a separate table, as an observation length and a repair flag."""

    length: str
    repaired: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.length, self.repaired)


@dataclass(frozen=True)
class FailureFlag:
    """End of life recorded in the readouts: ``flag`` is 1 on the day an asset failed."""

    flag: str

    @property
    def columns(self) -> tuple[str, ...]:
        return (self.flag,)


@dataclass(frozen=True)
class Fleet:
    """Schema, labelling and misclassification cost configuration for one asset type.

    Attributes:
        name: The fleet name used in uploads and reports.
        asset: The asset ID column.
        time: The column that orders an asset's readouts. Missing times sort last.
        tiebreak: Columns that break ties between readouts of equal time. Never used as features.
        outcome: Where an asset's end of life is recorded.
        class_bounds: Inclusive upper bounds of remaining life, most urgent class first.
        costs: The cost matrix, indexed as ``costs[true class][predicted class]``.
        static_columns: Numeric readout columns that hold asset attributes, not measurements.
        trend_columns: Sensors to compute trends for. Empty means the first five numeric features.
        histograms: Sensors stored as bucket columns.
        imputer_strategy: The imputation strategy for missing numeric features.
        quantile_range: The lower and upper percentiles used for robust scaling.
    """

    name: str
    asset: str
    time: str
    tiebreak: tuple[str, ...] = ("seq",)
    outcome: StudyOutcome | FailureFlag | None = None
    class_bounds: tuple[float, ...] = ()
    costs: tuple[tuple[int, ...], ...] = ()
    static_columns: tuple[str, ...] = ()
    trend_columns: tuple[str, ...] = ()
    histograms: tuple[Histogram, ...] = ()
    imputer_strategy: str = "median"
    quantile_range: tuple[float, float] = (25.0, 75.0)

    def __post_init__(self) -> None:
        if list(self.class_bounds) != sorted(set(self.class_bounds)):
            raise ValueError(
                f"class bounds must rise strictly, got {self.class_bounds}"
            )
        num_classes = len(self.classes)
        if (
            self.costs
            and [len(row) for row in self.costs] != [num_classes] * num_classes
        ):
            raise ValueError(
                f"fleet {self.name!r} needs a {num_classes} by {num_classes} cost matrix"
            )

    @property
    def classes(self) -> range:
        """The urgency classes. Class 0 is safe, and a higher class means less remaining life."""
        return range(len(self.class_bounds) + 1)

    @property
    def order(self) -> tuple[str, ...]:
        """The sort columns for an asset's readouts."""
        return (self.time, *self.tiebreak)

    @property
    def outcome_columns(self) -> tuple[str, ...]:
        return self.outcome.columns if self.outcome else ()

    def canonical(self) -> Fleet:
        """Return a copy of this profile that uses the canonical asset and time column names."""
        return replace(self, asset=CANONICAL_ASSET, time=CANONICAL_TIME)


LOAD_HISTOGRAM = Histogram("sensor_167")

VEHICLE = Fleet(
    name="vehicle",
    asset="vehicle_id",
    time="time_step",
    outcome=StudyOutcome(
        length="length_of_study_time_step", repaired="in_study_repair"
    ),
    # Maximum remaining time steps for classes 4, 3, 2 and 1.
    class_bounds=(6, 12, 24, 48),
    # Rows are true classes, columns predicted. A missed repair costs far more than a false alarm.
    costs=(
        (0, 20, 30, 40, 50),
        (200, 0, 20, 30, 40),
        (300, 200, 0, 20, 30),
        (400, 300, 200, 0, 20),
        (500, 400, 300, 200, 0),
    ),
    trend_columns=(
        "sensor_171_0",
        "sensor_666_0",
        "sensor_427_0",
        "sensor_837_0",
        "sensor_167_0",
    ),
    histograms=(LOAD_HISTOGRAM,),
)

DRIVE = Fleet(
    name="drive",
    asset="serial_number",
    time="date",
    outcome=FailureFlag("failure"),
    # Maximum remaining days for classes 2 and 1.
    class_bounds=(10, 20),
    # Rows are true classes, columns predicted.
    costs=(
        (0, 1, 3),
        (4, 0, 2),
        (15, 5, 0),
    ),
    static_columns=("capacity_bytes",),
)

FLEETS = (VEHICLE, DRIVE)


def get_fleet(fleet: str | Fleet) -> Fleet:
    """Look up a built-in fleet by trimmed, case-insensitive name. Return a ``Fleet`` unchanged."""
    if isinstance(fleet, Fleet):
        return fleet
    for profile in FLEETS:
        if profile.name == fleet.strip().lower():
            return profile
    raise ValueError(
        f"unknown fleet {fleet!r}; expected one of {[profile.name for profile in FLEETS]}"
    )
