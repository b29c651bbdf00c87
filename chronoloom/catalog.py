"""Registry of named queries: every public function taking `(spark, data_dir)` in the modules listed here."""

from collections.abc import Callable
from importlib import import_module
from inspect import isfunction, signature

from pyspark.sql import DataFrame

JOB_MODULES = [
    "chronoloom.plans.warehouse.queries",
    "chronoloom.plans.products.queries",
    "chronoloom.plans.phones.queries",
    "chronoloom.plans.parties.queries",
    "chronoloom.plans.accounts.queries",
    "chronoloom.plans.quality.queries",
    "chronoloom.plans.models.queries",
    "chronoloom.streaming.queries",
]
STEP_QUERY_MODULES = [
    "chronoloom.plans.phones.steps",
    "chronoloom.plans.warehouse.steps",
    "chronoloom.plans.recipes.storage",
    "chronoloom.plans.recipes.relational",
    "chronoloom.plans.recipes.expressions",
]

Query = Callable[..., DataFrame]


def get_module_queries(module_name: str) -> dict[str, Query]:
    return {
        name: member
        for name, member in vars(import_module(module_name)).items()
        if isfunction(member)
        and member.__module__ == module_name
        and not name.startswith("_")
        and list(signature(member).parameters)[:2] == ["spark", "data_dir"]
    }


def get_all_queries() -> dict[str, Query]:
    return {
        name: query
        for module in JOB_MODULES + STEP_QUERY_MODULES
        for name, query in get_module_queries(module).items()
    }
