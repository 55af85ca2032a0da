"""Check rules: the fixed strings and orderings the licence check compares against.

Every verdict depends on these values, so they live in one immutable place.
The three profiles (JSON call, browser page, trial run) are presets of one
``RuleSet``; a data team changes a rule here, not in the operators.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Licence type strings exactly as the registry writes them.
TDVL = "Taxi Driver's Vocational Licence (TDVL)"
PDVL = "Private Hire Car Driver's Vocational Licence (PDVL)"
BDVL = "Bus Driver's Vocational Licence (BDVL)"
LICENCE_TYPES = (TDVL, PDVL, BDVL)

# Driver categories on the roster.
PRIVATE_HIRE = "PRIVATE_HIRE"
HOURLY_RENTAL = "HOURLY_RENTAL"
TAXI = "TAXI"
HIRE_TYPES = (PRIVATE_HIRE, HOURLY_RENTAL)

# Vehicle class code of a bus.
BUS_CAR_TYPE = 3001

# Licence status that passes the check.
VALID = "Valid"

# Non-passing statuses in the order the check reports them (first held wins).
STATUSES_FULL = (
    "Revoked",
    "Suspended",
    "Cancelled",
    "Application Lapsed",
    "Approved to Attend Course",
    "Pending Licence Issuance",
    "Application Withdrawn",
    "Expired",
)
# The browser check and the trial run know only the first five.
STATUSES_SHORT = STATUSES_FULL[:5]

# Expiry placeholder written by the registry when there is no date.
NOT_APPLICABLE = "N.A."

# Identity number shape: prefix S/T/F/G, seven decimal digits (any Unicode
# decimal digit), one capital letter, optionally one final line feed.
# (?U) makes \d Unicode-aware; (?d) makes $ accept only a final \n.
ID_PATTERN = r"(?Ud)^[STFG]\d{7}[A-Z]$"

# Remarks written by the check.
INVALID_KEY = "Invalid NRIC or DOB"
ERROR = "Error"
NO_RECORD = "No record found"
NO_VL_RECORD = "No VL record found"
INVALID_TYPE = "Invalid driver type"
NO_ELIGIBLE = "No valid record of corresponding license"
UNKNOWN_STATUS = "Unknown status found"
MISMATCH = "Mismatched expiry"
UNREADABLE_TABLE = "Unable to read table information"
MISSING_NRIC = "Missing NRIC"
MISSING_BIRTH = "Missing birth date"

# Value of the source column on browser-check rows.
HTML_SOURCE = "LTA"

# Header text the results table must carry, and the No-record marker.
HTML_TYPE_HEADER = "VL Type"
HTML_STATUS_HEADER = "Status"
HTML_EXPIRY_HEADER = "Expiry Date"
HTML_NO_RECORD = "No record Found"
HTML_RESULTS_ID = "license-results"

# Shard count of a monthly run and rows of a trial run.
DEFAULT_SHARDS = 40
PREVIEW_ROWS = 50


@dataclass(frozen=True)
class RuleSet:
    """One profile of the licence check.

    validate_keys: reject bad ID or birth date before the lookup.
    statuses: non-passing statuses reported, in priority order.
    drop_na_expiry: ignore ``N.A.`` (and empty) expiries in the maximum.
    reconcile: compare the found expiry with the stored one.
    """

    name: str
    validate_keys: bool = True
    statuses: tuple[str, ...] = STATUSES_FULL
    drop_na_expiry: bool = True
    reconcile: bool = True
    licence_types: tuple[str, ...] = field(default=LICENCE_TYPES)


JSON_RULES = RuleSet("json")
HTML_RULES = RuleSet("html", statuses=STATUSES_SHORT, drop_na_expiry=False)
PREVIEW_RULES = RuleSet("preview", validate_keys=False, statuses=STATUSES_SHORT, reconcile=False)
