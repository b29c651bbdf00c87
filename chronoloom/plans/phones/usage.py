"""Reports on customer phone usage over time. Each function takes the result of `contacts.get_customer_phones`."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chronoloom.functions.logic import decode, holds
from chronoloom.functions.validity import (
    EFFECTIVE_TO,
    EFFECTIVE_FROM,
    is_nonempty_period,
)
from chronoloom.operators.ordered import OrderedGroups, max_before
from chronoloom.operators.periods import merge_periods, resolve_overlaps
from chronoloom.plans.phones.contacts import CUSTOMER
from chronoloom.plans.phones.rules import (
    SOURCES,
    SOURCE_POINTS,
    TYPE_POINTS,
    has_good_quality,
    has_type,
)
from chronoloom.scratch import materialize

_PERIOD_RENAMES = {EFFECTIVE_FROM: "period_from", EFFECTIVE_TO: "period_to"}


def merge_usage_periods(customer_phones: DataFrame) -> DataFrame:
    """Merge contiguous periods per customer and phone across types and sources, counting each period's sources."""
    n_sources = F.size(F.collect_set("src_cd")).cast("long").alias("n_sources")
    return merge_periods(
        customer_phones, [CUSTOMER, "phone_num"], n_sources, detail=["src_cd"]
    ).withColumnsRenamed(_PERIOD_RENAMES)


def build_main_phone_periods(customer_phones: DataFrame) -> DataFrame:
    """Build each customer's main phone timeline from the highest-priority contact valid on each day."""
    priority_order = [
        ~holds("trust_system_flg"),
        ~has_good_quality(),
        -decode("src_cd", SOURCE_POINTS),
        -decode("contact_type_cd", TYPE_POINTS),
        -F.unix_date(EFFECTIVE_FROM),
    ]
    timeline = resolve_overlaps(
        customer_phones.where(F.col("src_cd").isin(SOURCES)),
        [CUSTOMER],
        priority_order,
        "phone_num",
    )
    return timeline.select(
        CUSTOMER, EFFECTIVE_FROM, EFFECTIVE_TO, "phone_num"
    ).withColumnsRenamed(_PERIOD_RENAMES)


def find_shared_phones(customer_phones: DataFrame) -> DataFrame:
    """Find phones with multiple customers, with total and notified customer counts and the earliest holder."""
    first_holder = F.min(F.struct("since", CUSTOMER))
    return (
        customer_phones.groupBy("phone_num", CUSTOMER)
        .agg(
            F.min(EFFECTIVE_FROM).alias("since"),
            F.bool_or(has_type("NotificPhone")).alias("is_notified"),
        )
        .groupBy("phone_num")
        .agg(
            F.count("*").alias("n_customers"),
            F.count_if("is_notified").alias("n_notified"),
            first_holder[CUSTOMER].alias("first_customer_rk"),
            first_holder["since"].alias("held_since"),
        )
        .where(F.col("n_customers") > 1)
    )


def find_recycled_phones(customer_phones: DataFrame) -> DataFrame:
    """Find phone numbers reassigned to a new customer after all previous holders released them."""
    holders = materialize(
        customer_phones.where(is_nonempty_period())
        .groupBy("phone_num", CUSTOMER)
        .agg(
            F.min(EFFECTIVE_FROM).alias(EFFECTIVE_FROM),
            F.max(EFFECTIVE_TO).alias(EFFECTIVE_TO),
        )
    )
    previous_holder = F.col("last_to_leave")
    return (
        OrderedGroups.of(holders, ["phone_num"], [EFFECTIVE_FROM, CUSTOMER])
        .scan(last_to_leave=max_before(F.struct(EFFECTIVE_TO, CUSTOMER)))
        .rows.where(F.col(EFFECTIVE_FROM) >= previous_holder[EFFECTIVE_TO])
        .select(
            "phone_num",
            F.col(CUSTOMER).alias("new_customer_rk"),
            previous_holder[CUSTOMER].alias("old_customer_rk"),
            previous_holder[EFFECTIVE_TO].alias("released_date"),
            F.col(EFFECTIVE_FROM).alias("taken_date"),
            F.datediff(EFFECTIVE_FROM, previous_holder[EFFECTIVE_TO]).alias(
                "idle_days"
            ),
        )
    )
