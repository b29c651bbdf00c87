"""Exact and approximate profiling of raw contacts, used to assess each source system's data quality."""

from datetime import date
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chronoloom.functions.sketches import (
    distinct_sketch,
    estimate_distinct,
    sketch_salt,
)
from chronoloom.functions.text import canonical_phone, is_placeholder
from chronoloom.functions.validity import is_valid_on
from chronoloom.operators.aggregates import find_frequent_values
from chronoloom.operators.joins import lookup_join, union_all
from chronoloom.plans.phones.contacts import PARTY
from chronoloom.plans.phones.rules import SOURCES, has_good_quality, is_phone
from chronoloom.scratch import materialize

CONTACT_VALUE = "contact_desc"

# 2^16 sketch entries give a standard error of 0.4% of the union size.
_OVERLAP_SKETCH_BITS = 16


def spellings(contacts: DataFrame) -> DataFrame:
    """Return each distinct raw phone string with its canonical form and the number of variants sharing that form."""
    variants = (
        contacts.where(is_phone())
        .groupBy(CONTACT_VALUE)
        .agg(F.count("*").alias("n_rows"))
    )
    variants = materialize(
        variants.withColumn("canonical_phone", canonical_phone(CONTACT_VALUE))
    )
    variant_counts = variants.groupBy("canonical_phone").agg(
        F.count("*").alias("n_spellings")
    )
    return lookup_join(
        variants.withColumn("is_placeholder", is_placeholder("canonical_phone")),
        variant_counts,
        ["canonical_phone"],
    )


def build_quality_scorecard(contacts: DataFrame, as_of_date: date) -> DataFrame:
    """Compute volume and quality metrics by source system and contact type, with subtotals and a grand total.

    A cube with two distinct counts would expand every contact into twelve rows, so each measure is pre-aggregated
    to its own grain before the cube is applied.
    """
    dimensions = ["src_cd", "contact_type_cd"]
    grain = F.get(
        F.lit(["source_type", "source", "type", "total"]), F.grouping_id().cast("int")
    ).alias("grain")
    quality_checks = {
        "current_share": is_valid_on(as_of_date),
        "trusted_share": "trust_system_flg",
        "good_share": has_good_quality(),
    }

    counts = (
        contacts.groupBy(*dimensions)
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in quality_checks.items()
            ),
        )
        .cube(*dimensions)
        .agg(grain, *(F.sum(name).alias(name) for name in ["n_rows", *quality_checks]))
    )
    distinct_counts = [
        contacts.select(*dimensions, column)
        .distinct()
        .cube(*dimensions)
        .agg(grain, F.count_distinct(column).alias(name))
        for name, column in {"n_parties": PARTY, "n_values": CONTACT_VALUE}.items()
    ]
    return (
        union_all([counts, *distinct_counts])
        .groupBy("grain", *dimensions)
        .agg(
            *(F.sum(name).alias(name) for name in ["n_rows", "n_parties", "n_values"]),
            *((F.sum(name) / F.sum("n_rows")).alias(name) for name in quality_checks),
        )
    )


def estimate_column_profile(contacts: DataFrame) -> DataFrame:
    """Compute exact row and null counts and approximate distinct counts, per source and in total, in one pass."""
    partial_aggs = contacts.groupBy("src_cd", sketch_salt()).agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col(CONTACT_VALUE).isNull()).alias("n_null_values"),
        distinct_sketch(PARTY).alias("parties"),
        distinct_sketch(CONTACT_VALUE).alias("values"),
    )
    measures = [
        *(
            F.coalesce(F.sum(name), F.lit(0)).alias(name)
            for name in ["n_rows", "n_null_values"]
        ),
        estimate_distinct("parties").alias("approx_parties"),
        estimate_distinct("values").alias("approx_values"),
    ]
    per_source = partial_aggs.groupBy(F.lit(False).alias("is_total"), "src_cd").agg(
        *measures
    )
    return union_all(
        [per_source, partial_aggs.agg(F.lit(True).alias("is_total"), *measures)]
    )


def dominant_values(contacts: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find contact values in more than `min_share` of the rows, typically placeholders and switchboard numbers."""
    return find_frequent_values(contacts, CONTACT_VALUE, min_share)


def estimate_source_overlap(contacts: DataFrame) -> DataFrame:
    """Estimate the union and intersection sizes of the contact values for each pair of source systems."""
    sources = sorted(SOURCES)

    def merge_sketches(sketch: Column) -> Column:
        return F.theta_union_agg(sketch, _OVERLAP_SKETCH_BITS)

    def estimate_pair_overlap(src_a: str, src_b: str) -> Column:
        union_size = F.theta_sketch_estimate(
            F.theta_union(src_a, src_b, _OVERLAP_SKETCH_BITS)
        )
        return F.struct(
            F.lit(src_a).alias("src_a"),
            F.lit(src_b).alias("src_b"),
            union_size.alias("approx_union"),
            F.least(
                union_size, F.theta_sketch_estimate(F.theta_intersection(src_a, src_b))
            ).alias("approx_common"),
            (
                F.least(F.theta_sketch_estimate(src_a), F.theta_sketch_estimate(src_b))
                > 0
            ).alias("both_exist"),
        )

    return (
        contacts.where(F.col("src_cd").isin(sources) & F.col(CONTACT_VALUE).isNotNull())
        .groupBy("src_cd", sketch_salt())
        .agg(
            F.theta_sketch_agg(F.xxhash64(CONTACT_VALUE), _OVERLAP_SKETCH_BITS).alias(
                "sketch"
            )
        )
        .agg(
            *(
                merge_sketches(
                    F.when(F.col("src_cd") == source, F.col("sketch"))
                ).alias(source)
                for source in sources
            )
        )
        .select(
            F.inline(
                F.array(
                    *(
                        estimate_pair_overlap(src_a, src_b)
                        for src_a, src_b in combinations(sources, 2)
                    )
                )
            )
        )
        .where("both_exist")
        .drop("both_exist")
    )
