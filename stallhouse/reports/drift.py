"""Schema drift: the fields and types seen in JSON sources, including those dropped on load."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stallhouse.functions import json
from stallhouse.functions.numbers import safe_divide
from stallhouse.functions.times import date_of
from stallhouse.operators.joins import join_dimension
from stallhouse.operators.rows import evaluate_once
from stallhouse.session import materialize
from stallhouse.sources.feeds import FEED_TABLES


def _tag_objects_with_source(source_name: Column, json_values: Column) -> Column:
    """Filter an array of masked JSON values to objects and tag each with its source name."""
    objects = F.filter(
        F.coalesce(json_values, F.array()), lambda value: value.startswith("{")
    )
    return F.transform(
        objects,
        lambda obj: F.struct(source_name.alias("source_name"), obj.alias("shape")),
    )


def _extract_objects(
    df: DataFrame, arrival_col: str, is_parseable: Column, objects: Column
) -> DataFrame:
    masked = evaluate_once(
        df, shape=F.when(is_parseable, json.mask_string_values(F.col("body")))
    )
    exploded = masked.select(
        date_of(arrival_col).alias("arrival_date"), F.inline_outer(objects)
    )
    return exploded.filter(F.isnotnull("source_name"))


def _extract_all_objects(
    orders: DataFrame, clicks: DataFrame, responses: DataFrame
) -> DataFrame:
    body, root = F.col("body"), F.array("shape")
    is_object = json.parse_top_level_fields(body).isNotNull()
    nested = F.from_json("shape", "customer string, items string")
    order_objects = F.concat(
        _tag_objects_with_source(F.lit("order"), root),
        _tag_objects_with_source(F.lit("customer"), F.array(nested["customer"])),
        _tag_objects_with_source(
            F.lit("item"), F.from_json(nested["items"], "array<string>")
        ),
    )
    entity = F.coalesce(
        *(F.when(F.col("feed") == f, t.entity) for f, t in FEED_TABLES.items())
    )
    feed_objects = _tag_objects_with_source(
        entity, F.from_json("shape", "array<string>")
    )
    feed_responses = responses.filter(entity.isNotNull())
    return (
        _extract_objects(orders, "enqueued_at", is_object, order_objects)
        .union(
            _extract_objects(
                clicks,
                "enqueued_at",
                is_object,
                _tag_objects_with_source(F.lit("click"), root),
            )
        )
        .union(
            _extract_objects(
                feed_responses,
                "fetched_at",
                json.is_array_of_objects(body),
                feed_objects,
            )
        )
    )


def source_schema_drift(
    orders: DataFrame, clicks: DataFrame, responses: DataFrame
) -> DataFrame:
    """Count objects by source, day, field and JSON type, with each field and type's first-seen date.

    Each body is read once. Every object is also counted under a null field name, which gives the
    daily total without a second scan. Each ``first_seen`` window partition has one row per day.
    """
    objects = _extract_all_objects(orders, clicks, responses)
    parsed = evaluate_once(objects, fields=F.from_json("shape", "map<string, string>"))
    field_names = F.array_append(
        F.array_distinct(F.map_keys("fields")), F.lit(None).cast("string")
    )
    group_keys = ["source_name", "arrival_date"]
    json_type = json.infer_json_type(F.try_element_at("fields", F.col("field_name")))
    counts = materialize(
        parsed.select(*group_keys, "fields", F.explode(field_names).alias("field_name"))
        .groupBy(*group_keys, "field_name", json_type.alias("json_type"))
        .agg(F.count("*").alias("object_count"))
    )
    totals = counts.filter("field_name IS NULL").selectExpr(
        *group_keys, "object_count AS objects"
    )
    field_window = Window.partitionBy("source_name", "field_name", "json_type")
    return join_dimension(
        counts.filter("field_name IS NOT NULL"), totals, group_keys
    ).select(
        *counts.columns,
        safe_divide("object_count", "objects").alias("object_share"),
        F.min("arrival_date").over(field_window).alias("first_seen"),
    )
