"""Automatic relational aggregation (deep feature synthesis to depth two).

Relationships are declared as (parent, parent key, child, foreign key).  For a
target table, every child table is aggregated per parent key with a fixed
set of primitives -- numeric columns: count, sum, mean, std, min, max, skew;
text columns: distinct count and mode -- and a child's own parents'
attributes are brought onto the child first, so they are aggregated too
(depth two, e.g. ``MEAN(rides.drivers.age)``).  Each child becomes one
``groupBy().agg``; the blocks are left-joined onto the target, constant
columns are dropped and names are cleaned.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldstack.functions.columns import adjusted_skewness, clean_name
from foldstack.plans.features import constant_columns, labelled_cars
from foldstack.session import cut_lineage
from foldstack.sources.tables import read_table

NUMERIC_TYPES = ("double", "int", "bigint", "float", "smallint", "tinyint")


@dataclass(frozen=True)
class Relationship:
    parent: str
    parent_key: str
    child: str
    child_key: str


def _q(c: str):
    """A column by its literal name (names may contain dots)."""
    return F.col(f"`{c}`")


def _numeric_aggs(prefix: str, c: str) -> list:
    x = _q(c).cast("double")
    return [F.sum(x).alias(f"SUM({prefix}.{c})"), F.avg(x).alias(f"MEAN({prefix}.{c})"),
            F.stddev_samp(x).alias(f"STD({prefix}.{c})"), F.min(x).alias(f"MIN({prefix}.{c})"),
            F.max(x).alias(f"MAX({prefix}.{c})"), adjusted_skewness(x).alias(f"SKEW({prefix}.{c})")]


def aggregate_child(child: DataFrame, name: str, key: str, exclude: Sequence[str] = ()) -> DataFrame:
    """One aggregation of a child table per foreign key with the fixed primitives."""
    types = dict(child.dtypes)
    aggs = [F.count(F.lit(1)).alias(f"COUNT({name})")]
    for c in child.columns:
        if c == key or c in exclude:
            continue
        if types[c] in NUMERIC_TYPES:
            aggs += _numeric_aggs(name, c)
        elif types[c] == "string":
            aggs += [F.count_distinct(_q(c)).alias(f"NUM_UNIQUE({name}.{c})"),
                     F.mode(_q(c), True).alias(f"MODE({name}.{c})")]
    return child.groupBy(key).agg(*aggs)


def synthesize(tables: dict[str, DataFrame], relationships: Sequence[Relationship], target: str,
               index: str, ids: Sequence[str] = ()) -> DataFrame:
    """Depth-two features for ``target`` from the declared relationships."""
    out = tables[target]
    for rel in relationships:
        if rel.parent != target:
            continue
        child = tables[rel.child]
        exclude = [c for c in ids if c != rel.child_key]
        # Depth two: attributes of the child's other parents, prefixed by their name.
        for up in relationships:
            if up.child == rel.child and up.parent != target:
                parent = tables[up.parent]
                renamed = parent.select(F.col(up.parent_key).alias(up.child_key), *[
                    F.col(c).alias(f"{up.parent}.{c}") for c in parent.columns if c != up.parent_key])
                child = child.join(renamed, up.child_key, "left")
                exclude.append(up.child_key)
        block = aggregate_child(child, rel.child, rel.child_key, exclude)
        out = out.join(block.withColumnRenamed(rel.child_key, index), index, "left")
    return out


def relational_car_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cars with automatically aggregated rides (plus their drivers) and repairs."""
    cars = labelled_cars(spark, data_dir)
    tables = {
        "cars": cars,
        "rides": read_table(spark, data_dir, "rides_info").dropDuplicates().drop("ride_date"),
        "drivers": read_table(spark, data_dir, "driver_info").drop("first_ride_date"),
        "fixes": read_table(spark, data_dir, "fix_info").dropDuplicates().drop("fix_date"),
    }
    rels = [Relationship("cars", "car_id", "rides", "car_id"),
            Relationship("drivers", "user_id", "rides", "user_id"),
            Relationship("cars", "car_id", "fixes", "car_id")]
    wide = synthesize(tables, rels, "cars", "car_id", ids=["ride_id", "user_id", "worker_id"])
    names = [clean_name(c) for c in wide.columns]
    if len(set(names)) != len(names):
        raise ValueError("cleaned feature names collide")
    table = cut_lineage(wide.toDF(*names))
    protected = {"car_id", "split", "target_reg", "target_class"}
    drop = constant_columns(table.where(F.col("split") == "train"),
                            [c for c in table.columns if c not in protected])
    return table.drop(*drop)
