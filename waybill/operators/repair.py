"""Clean logged events: normalize spellings and timestamps, and fill nulls within each shipment."""

from __future__ import annotations

import string
import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    count,
    create_map,
    explode,
    isnotnull,
    isnull,
    lit,
    lower,
    make_valid_utf8,
    struct,
    translate,
    trim,
    try_element_at,
    when,
)

from waybill.functions import clock
from waybill.functions.stages import STAGES
from waybill.functions.tariff import PRIORITIES
from waybill.operators.joins import broadcast_if_small, with_group_aggregates
from waybill.operators.registers import LANE
from waybill.schema import EVENT_SCHEMA, EVENT_FIELDS, SHIPMENT_ATTRIBUTES, TEXT
from waybill.session import materialize


def repair_events(log: DataFrame, cities: DataFrame) -> DataFrame:
    """Repair every log row and list its modified fields alphabetically in `changed_fields`.

    Blank strings become null, and ids are trimmed and uppercased. Cities, priorities and statuses
    that differ from a known value only in case, surrounding spaces or Unicode form get its
    canonical spelling, and parseable timestamps are formatted in UTC. A null attribute is then
    filled if all of the shipment's non-null values for it agree. The repair is idempotent.
    """
    df = log.withColumn("source", struct(*EVENT_FIELDS))
    string_fields = [field.name for field in EVENT_SCHEMA if field.dataType == TEXT]
    df = df.withColumns(
        {name: when(trim(name) != "", col(name)) for name in string_fields}
    )
    utc_timestamp = clock.format_utc(clock.parse_timestamp(col("timestamp")))
    df = _normalize_city_names(df, cities).withColumns(
        {
            "shipment_id": _trim_and_uppercase("shipment_id"),
            "vehicle_id": _trim_and_uppercase("vehicle_id"),
            "priority": _normalize_spelling("priority", PRIORITIES),
            "status": _normalize_spelling("status", STAGES),
            "timestamp": coalesce(utc_timestamp, "timestamp"),
        }
    )
    # Shuffle only these change flags rather than the original values.
    change_flags = [
        (~col(n).eqNullSafe(col(f"source.{n}"))).alias(n) for n in EVENT_FIELDS
    ]
    df = df.select("log_id", *EVENT_FIELDS, struct(*change_flags).alias("respelled"))
    fill_values = [
        when(
            isnotnull("shipment_id") & (F.min(name) == F.max(name)), F.min(name)
        ).alias(name)
        for name in SHIPMENT_ATTRIBUTES
    ]
    changed_fields = [when(_is_changed(name), name) for name in sorted(EVENT_FIELDS)]
    return (
        with_group_aggregates(
            df, ["shipment_id"], [struct(*fill_values).alias("agreed")], "log_id"
        )
        .withColumn("changed_fields", concat_ws(",", *changed_fields))
        .withColumns(
            {name: coalesce(name, f"agreed.{name}") for name in SHIPMENT_ATTRIBUTES}
        )
        .select("log_id", *EVENT_FIELDS, "changed_fields")
    )


def _is_changed(name: str) -> Column:
    """Return whether a field was changed by normalization or is a null that will be filled."""
    was_normalized = col(f"respelled.{name}")
    if name not in SHIPMENT_ATTRIBUTES:
        return was_normalized
    return was_normalized | (isnull(name) & isnotnull(f"agreed.{name}"))


def _trim_and_uppercase(name: str) -> Column:
    return translate(trim(name), string.ascii_lowercase, string.ascii_uppercase)


def _normalize_spelling(name: str, canonical_values: Sequence[str]) -> Column:
    """Map matches to `canonical_values`, which are ASCII and so need no Unicode normalization."""
    lookup = create_map(
        *[lit(form) for value in canonical_values for form in (value.lower(), value)]
    )
    return coalesce(try_element_at(lookup, lower(trim(name))), name)


def _normalize_city_names(df: DataFrame, cities: DataFrame) -> DataFrame:
    """Map origin and destination to their canonical spelling in `cities`.

    Spark has no built-in Unicode normalization, so a Python UDF is applied to distinct names only.
    """

    @arrow_udf("string")
    def normalize_names(names: pa.Array) -> pa.Array:
        normalized = (
            unicodedata.normalize("NFC", n.strip(" ").lower())
            for n in names.to_pylist()
        )
        return pa.array(normalized, pa.string())

    unambiguous_cities = (
        cities.select("city", normalize_names("city").alias("plain"))
        .groupBy("plain")
        .agg(when(count("*") == 1, F.min("city")).alias("city"))
    )
    raw_names = df.select(
        explode(array_compact(array(*LANE))).alias("written")
    ).distinct()
    spellings = raw_names.withColumn(
        "plain", normalize_names(make_valid_utf8("written"))
    )
    lookup = broadcast_if_small(
        materialize(spellings.join(unambiguous_cities, "plain").drop("plain"))
    )
    for city_col in LANE:
        df = df.join(lookup.toDF(city_col, "city"), city_col, "left")
        df = df.withColumn(city_col, coalesce("city", city_col)).drop("city")
    return df
