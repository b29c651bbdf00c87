"""Business rules for ranking a customer's contacts."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F

from chronoloom.functions.logic import holds

# Source code of the master data (MDM) system, and its party type description for individuals.
MASTER_SOURCE = "MDMP"
INDIVIDUAL_TYPE_DESC = "физическое лицо"

# Source system and phone type weights, highest priority first, and the validation codes treated as good quality.
SOURCE_POINTS = {"MDMP": 4000, "WAYN": 3000, "RTLL": 2000, "RTLS": 1000, "CFTB": 0}
TYPE_POINTS = {
    "NotificPhone": 400,
    "ATMPhone": 300,
    "MobilePersonalPhone": 200,
    "MobileWorkNumber": 100,
    "HomePhone": 0,
}
GOOD_QUALITY_CODES = ["GOOD", "GOOD;;", "GOOD_REPLACED_CODE"]

SOURCES = list(SOURCE_POINTS)
LOCAL_SOURCES = [source for source in SOURCES if source != MASTER_SOURCE]
PHONE_TYPES = list(TYPE_POINTS)


@dataclass(frozen=True)
class ScoringWeights:
    """Weights used to score contacts. By default each criterion outweighs all lower-priority criteria combined.

    Contacts whose source is not in `sources` are dropped. Those whose type is not in `types` get a null score.
    """

    still_valid: int = 10_000_000
    not_duplicate: int = 1_000_000
    trusted: int = 100_000
    good_quality: int = 10_000
    sources: Mapping[str, int] = field(default_factory=SOURCE_POINTS.copy)
    types: Mapping[str, int] = field(default_factory=TYPE_POINTS.copy)
    latest_start: int = 10


DEFAULT_WEIGHTS = ScoringWeights()


def is_master_source() -> Column:
    return F.col("src_cd").eqNullSafe(MASTER_SOURCE)


def is_local_source() -> Column:
    return F.col("src_cd").isin(LOCAL_SOURCES)


def has_good_quality() -> Column:
    return holds(F.col("contact_quality_code").isin(GOOD_QUALITY_CODES))


def has_type(contact_type: str) -> Column:
    return F.col("contact_type_cd").eqNullSafe(contact_type)


def is_phone() -> Column:
    return (
        F.col("contact_type_cd").isin(PHONE_TYPES) & F.col("contact_desc").isNotNull()
    )
