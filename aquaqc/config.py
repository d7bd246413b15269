"""Rule constants and behaviour options for the QC job.

Every threshold the screening rules use lives in one frozen dataclass so a
run can be reproduced from its arguments alone.  The defaults reproduce the
established QC procedure exactly, including its known quirks; each quirk has
a named option, off by default, that gives the corrected result.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

# Verdict strings written into the screened tables.
PASS = "Pass"
FAIL = "Fail"
NO_LOQ = "Can Not Be Calculated due to NA LOQ"


@dataclass(frozen=True)
class DateWindow:
    """Inclusive range of sampling days, read from the yyyyMMdd id prefix; None leaves a side open."""

    start: dt.date | None = None
    end: dt.date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(f"window start {self.start} is after its end {self.end}")

    @classmethod
    def last_days(cls, days: int = 365, end: dt.date | None = None) -> "DateWindow":
        """The window that begins so many days before ``end``, which is today unless given."""
        end = end or dt.date.today()
        return cls(end - dt.timedelta(days=days), end)

    @property
    def label(self) -> str:
        return f"QC_Report_{self.start or 'first'}_to_{self.end or 'last'}"


# Every sampling day there is; jobs default to it.
FULL_HISTORY = DateWindow()


@dataclass(frozen=True)
class SensorRule:
    """A field sensor whose calibration must be current on a sampling day."""

    sensor: str
    codes: tuple[str, ...]
    max_age_days: int
    sheet: str


# Sensor, the analyte codes it measures, how many days a calibration stays
# valid, and the calibration log sheet that records it.
SENSOR_RULES: tuple[SensorRule, ...] = (
    SensorRule("spec_cond", ("00094",), 7, "Specific Conductance"),
    SensorRule("ph", ("00400",), 7, "pH"),
    SensorRule("do", ("00299", "00301"), 0, "DO"),
    SensorRule("orp", ("00090",), 60, "ORP"),
    SensorRule("chl", ("32241", "32244"), 60, "Chlorophyll"),
    SensorRule("phyco", ("32242",), 60, "Phycocyanin"),
    SensorRule("turb", ("00076",), 60, "Turbidity"),
)

# Sheets whose second column is called Cal_Date and whose fourth column is the
# next due date; the other sensor sheets call the second column Date.
CAL_DATE_SHEETS: tuple[str, ...] = ("ORP", "Turbidity", "Phycocyanin", "Chlorophyll")

# Sheets that hold reference standards rather than calibration events.
STANDARDS_SHEETS: tuple[str, ...] = ("Standards", "Chlorophyll Standards Table")

# Heading lines at the top of each calibration log sheet.
LOG_HEADING_LINES = 5

# Dissolved-oxygen codes: a day with only these is a lake profile day.
PROFILE_CODES: tuple[str, ...] = ("00299", "00301")

# Report groups in report order; the first four also get RPD statistics.
REPORT_GROUPS: tuple[str, ...] = (
    "Sediment", "Phys_DUP", "Chem_DUP", "SPL", "RNS", "FBLK", "TBLK", "DDL",
)
RPD_STAT_GROUPS: tuple[str, ...] = ("Sediment", "Phys_DUP", "Chem_DUP", "SPL")


@dataclass(frozen=True)
class QCRules:
    """Thresholds and switches of the chemistry and biology screening."""

    nd_factor: float = 0.5
    micro_unit: str = "ug/L"
    milli_unit: str = "mg/L"
    unit_divisor: float = 1000.0
    rpd_limit: float = 20.0
    band_factor: float = 5.0
    diff_factor: float = 2.0
    replicate_types: tuple[str, ...] = ("DUP", "SPL", "DDL")
    blank_types: tuple[str, ...] = ("FBLK", "RNS")
    rpd_always_parameter: str = "ORP"
    total_nitrogen: str = "Nitrogen, Tot"
    kjeldahl: str = "Kjeldahl, Tot"
    nitrate: str = "NO2+NO3, Tot"
    field_lab: str = "FIELD"
    sediment_type: str = "S"
    plankton_types: tuple[str, ...] = ("PQN", "PQL", "ZQL", "ZQN")
    bray_curtis_limit: float = 0.25
    # Corrections, all off by default.
    symmetric_low_band: bool = False
    null_safe_units: bool = False
    convert_loq: bool = False
    unpaired_is_null: bool = False
    missing_component_passes: bool = False
    include_field_only_taxa: bool = False
    # Keys of the pair deduplication and of the Bray-Curtis groups.
    pair_keys: tuple[str, ...] = ("loc_id", "assoc_samp", "storet_num", "qc_type")
    bray_curtis_keys: tuple[str, ...] = ("loc_id", "og_sample", "qc_type", "sample_type")
    sensors: tuple[SensorRule, ...] = field(default=SENSOR_RULES)

    def corrected(self) -> "QCRules":
        """The same rules with every documented correction switched on."""
        return replace(
            self,
            symmetric_low_band=True,
            null_safe_units=True,
            convert_loq=True,
            unpaired_is_null=True,
            missing_component_passes=True,
        )


DEFAULT_RULES = QCRules()
