"""Small dimension and rule tables: name lookups, joined without hints so that the planner checks their size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def place_names(places: DataFrame, kind: str) -> DataFrame:
    """``(name, code)`` of one kind of place, official and alias names alike.

    A name listed twice for one kind keeps its smallest code, so a lookup never
    multiplies rows.
    """
    return (places.filter(F.col("kind") == kind)
            .groupBy("name").agg(F.min("code").alias("code")))


def child_names(places: DataFrame, kind: str = "division") -> DataFrame:
    """``(parent_code, name, code)`` of places nested in a parent, e.g. divisions."""
    return (places.filter(F.col("kind") == kind)
            .groupBy("parent_code", "name").agg(F.min("code").alias("code")))


def collect_rules(rules: DataFrame, order: str = "rule_no") -> list[dict]:
    """A rule table is configuration: it is brought to the driver as a short list."""
    return [r.asDict() for r in rules.orderBy(order).collect()]
