"""Data quality checks: event-level rules, shipment-level rules and feed profiling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    bit_get,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    greatest,
    is_valid_utf8,
    isnotnull,
    isnull,
    json_object_keys,
    lit,
    schema_of_variant,
    sequence,
    stack,
    try_parse_json,
    when,
)

from waybill.functions import clock
from waybill.functions.stages import STAGES
from waybill.functions.tariff import (
    MAX_WEIGHT,
    MIN_WEIGHT,
    PRIORITIES,
    STANDARD_TARIFF,
    TOLERANCE,
    Tariff,
)
from waybill.operators.events import drop_null_rows, shipment_events, with_event_time
from waybill.operators.lifecycle import shipments
from waybill.operators.ordered import previous_row, with_running_aggregates
from waybill.operators.registers import with_city_details
from waybill.schema import EVENT_SCHEMA, EVENT_FIELDS, SHIPMENT_ATTRIBUTES, TEXT


def with_rule_violations(
    events: DataFrame, cities: DataFrame, tariff: Tariff = STANDARD_TARIFF
) -> DataFrame:
    """Add `broken_rules`, an alphabetically sorted array of the rules each event violates.

    A null violates only `missing_field`. The checks are stateless, so they also run on streams.
    """

    def is_unknown_city(city_col: str) -> Column:
        return isnotnull(city_col) & isnull(f"{city_col}_city")

    rules = {
        "bad_time": isnotnull("timestamp") & isnull("event_time"),
        "missing_field": greatest(*[isnull(name) for name in EVENT_FIELDS]),
        "same_city": col("origin") == col("destination"),
        "unknown_city": is_unknown_city("origin") | is_unknown_city("destination"),
        "unknown_priority": ~col("priority").isin(*PRIORITIES),
        "unknown_status": ~col("status").isin(*STAGES),
        "weight_range": ~col("weight").between(MIN_WEIGHT, MAX_WEIGHT),
        "wrong_tariff": F.abs(tariff.gap()) > TOLERANCE,
    }
    enriched = with_city_details(with_event_time(events), cities)
    return enriched.select(
        *events.columns, _true_condition_names(rules).alias("broken_rules")
    )


def contract_violations(log: DataFrame, cities: DataFrame) -> DataFrame:
    """Return one row per stored event and violated format or tariff rule."""
    checked = with_rule_violations(log, cities)
    return checked.select(
        "log_id", explode("broken_rules").alias("rule"), "shipment_id"
    )


def transition_violations(log: DataFrame) -> DataFrame:
    """Validate each event against the shipment's previous one and return one row per violation."""
    order_cols = ["event_time", "stage", "log_id"]
    events = drop_null_rows(shipment_events(log), "event_time", "stage")
    transitions = with_running_aggregates(
        events,
        ["shipment_id"],
        order_cols,
        before=previous_row("stage", *SHIPMENT_ATTRIBUTES),
    )

    previous = col("before")
    change_flags = [
        ~col(name).eqNullSafe(previous[name]) for name in SHIPMENT_ATTRIBUTES
    ]
    rules = {
        "bad_start": previous.isNull() & (col("stage") != 0),
        "bad_step": col("stage") != previous["stage"] + 1,
        "changed_attribute": previous.isNotNull() & greatest(*change_flags),
    }
    return transitions.select(
        "log_id",
        explode(_true_condition_names(rules)).alias("rule"),
        "shipment_id",
        "stage",
        previous["stage"].alias("previous_stage"),
    )


def feed_quality_daily(events: DataFrame) -> DataFrame:
    """Return row, null, empty-string and exact distinct counts per event date and field."""
    null_string = lit(None).cast("string")
    null_double = lit(None).cast("double")
    stack_args = []
    for field in EVENT_SCHEMA:
        value = col(field.name)
        stack_args += [lit(field.name)]
        stack_args += (
            [value, null_double] if field.dataType == TEXT else [null_string, value]
        )

    is_null = isnull("text") & isnull("number")
    return (
        with_event_time(events)
        .select(
            clock.utc_date("event_time").alias("event_date"),
            stack(lit(len(EVENT_SCHEMA)), *stack_args).alias(
                "field_name", "text", "number"
            ),
        )
        .groupBy("event_date", "field_name", "text", "number")
        .count()
        .groupBy("event_date", "field_name")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(is_null, col("count")).otherwise(0)).alias("null_count"),
            F.sum(when(col("text") == "", col("count")).otherwise(0)).alias(
                "empty_count"
            ),
            count_if(~is_null).alias("distinct_count"),
        )
    )


def payload_schema_drift(messages: DataFrame) -> DataFrame:
    """Report the observed top-level keys and JSON types, and whether they match the event schema.

    Messages that are not JSON objects are grouped into one row of type `broken`.
    """
    payload_map = try_parse_json(col("value").cast("string")).try_cast(
        "map<string,variant>"
    )
    # Sentinel for malformed messages. It is unambiguous: a JSON null is a variant, never a SQL null.
    sentinel_map = create_map(lit(""), lit(None).cast("variant"))
    fields = messages.select(
        "msg_offset",
        explode(coalesce(payload_map, sentinel_map)).alias("key", "member"),
    ).select(
        "msg_offset",
        when(isnotnull("member"), col("key")).alias("field_name"),
        schema_of_variant("member").alias("sql_type"),
    )

    sql_type = col("sql_type")
    json_type = (
        when(sql_type.isNull(), "broken")
        .when(sql_type == "STRING", "string")
        .when(sql_type == "VOID", "null")
        .when(sql_type == "BOOLEAN", "boolean")
        .when(sql_type.startswith("ARRAY"), "array")
        .when(sql_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
    string_fields = [field.name for field in EVENT_SCHEMA if field.dataType == TEXT]
    expected_type = when(col("field_name").isin(string_fields), "string").otherwise(
        "number"
    )
    is_expected = col("field_name").isin(*EVENT_FIELDS) & col("json_type").isin(
        expected_type, "null"
    )
    return (
        fields.groupBy("field_name", json_type.alias("json_type"))
        .agg(count("*").alias("messages"), F.min("msg_offset").alias("first_offset"))
        .withColumn("expected", is_expected)
    )


def broken_message_causes(messages: DataFrame) -> DataFrame:
    """Count malformed messages per arrival date and cause, with the first offset for debugging."""
    payload = col("value").cast("string")
    cause = (
        when(payload.isNull(), "missing")
        .when(~is_valid_utf8(payload), "not_utf8")
        .when(payload.rlike(r"^\s*\z"), "empty")
        .when(payload.rlike(r"^\s*\{"), "damaged_object")
        .when(try_parse_json(payload).isNull(), "not_json")
        .otherwise("not_an_object")
    )
    return (
        messages.filter(json_object_keys(payload).isNull())
        .groupBy(
            clock.utc_date("arrived_at").alias("arrival_date"), cause.alias("cause")
        )
        .agg(count("*").alias("messages"), F.min("msg_offset").alias("first_offset"))
    )


def lost_stage_events(log: DataFrame) -> DataFrame:
    """Count, per origin and stage, the shipments that passed the stage and those missing its event.

    A high loss rate suggests that a scanner or producer is dropping events.
    """
    stage_bitmask = bit_or(F.pow(2, "stage").cast("int")).alias("stages_seen")
    passed_stages = (
        shipments(log, ["origin"], stage_bitmask, F.max("stage").alias("top_stage"))
        .filter(col("top_stage") > 0)
        .withColumn("stage", explode(sequence(lit(0), col("top_stage") - 1)))
    )
    lost_count = count_if(bit_get("stages_seen", "stage") == 0)
    return passed_stages.groupBy("origin", "stage").agg(
        count("*").alias("passed"),
        lost_count.alias("lost"),
        (100.0 * lost_count / count("*")).alias("lost_pct"),
    )


def _true_condition_names(conditions: Mapping[str, Column]) -> Column:
    names = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(*names), "")
