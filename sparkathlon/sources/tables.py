"""Input table schemas, column groups and a loader for a directory of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, StructType

CHANNELS = tuple(f"x{number}" for number in range(1, 11))

SCHEMAS = {
    "vehicle_positions": (
        "ping_id bigint, vehicle_id bigint, vehicle_type int, recorded_at timestamp_ntz, received_at timestamp_ntz, "
        "latitude double, longitude double, speed_kmh double"
    ),
    "bank_contacts": (
        "contact_id bigint, split string, age int, balance double, duration_s int, campaign_calls int, "
        "earlier_calls int, job string, education string, contact_kind string, contact_month string, "
        "housing boolean, call_time string, lead_score double, deposit int"
    ),
    "car_listings": (
        "listing_id bigint, split string, title string, place string, model_year int, mileage_km int, power_hp int, "
        "seats int, engine_size string, fuel_type string, body_type string, gearbox string, colour string, "
        "drive string, doors string, mot_till string, extras string, guide_price double, price double"
    ),
    "sensor_readings": (
        "reading_id bigint, split string, logged_at string, temp_c double, humidity double, gas_raw double, "
        "smoke_ppm double, co_ppm double, flame_ir double, pressure_hpa double, vibration double, "
        "panel_state string, sensor_x double, sensor_y double, flux_energy double, resonance_str string, "
        "control_program string, alert_title string, system_log string, hazard string, failure int, "
        "anomaly_score double"
    ),
    "clip_frames": (
        "clip_id bigint, frame_number int, split string, hand_x double, hand_y double, hand_z double, "
        "foot_x double, foot_y double, foot_z double, action_class int, camera int"
    ),
    "word_readings": (
        "datapoint_id bigint, split string, text_name string, participant_id bigint, word_id string, word string, "
        "reading_ms double"
    ),
    "posts": (
        "post_id bigint, split string, author_id bigint, title string, body string, embedding array<float>, "
        "topic string, toxic int, severe_toxic int, obscene int, threat int, insult int, identity_hate int"
    ),
    "documents": "doc_id bigint, source string, text string",
    "post_pairs": "pair_id bigint, split string, left_post_id bigint, right_post_id bigint, relevance string",
    "search_queries": (
        "query_id bigint, split string, query_language string, query_text string, embedding array<float>, "
        "correct_post_id bigint"
    ),
    "image_detections": (
        "image_id bigint, split string, pred_boxes string, pred_scores string, pred_labels string, gt_boxes string, "
        "annotation string"
    ),
    "format_samples": (
        "sample_id bigint, format_name string, prompt_text string, field_json string, target_text string, "
        "model_text string"
    ),
    "state_transitions": "current_state bigint, action_no int, reward double, next_state bigint",
    "channel_readings": ", ".join(
        ["reading_id bigint", *(f"{name} double" for name in CHANNELS)]
    ),
}

CONTACT_NUMERIC_COLUMNS = (
    "age",
    "balance",
    "duration_s",
    "campaign_calls",
    "earlier_calls",
)
CONTACT_CATEGORICAL_COLUMNS = (
    "job",
    "education",
    "contact_kind",
    "contact_month",
    "housing",
)
LISTING_NUMERIC_COLUMNS = ("model_year", "mileage_km", "power_hp", "seats")
MEASUREMENT_COLUMNS = (
    "temp_c",
    "humidity",
    "gas_raw",
    "smoke_ppm",
    "co_ppm",
    "flame_ir",
    "pressure_hpa",
    "vibration",
)
JOINT_COLUMNS = ("hand_x", "hand_y", "hand_z", "foot_x", "foot_y", "foot_z")
MODERATION_FLAGS = (
    "toxic",
    "severe_toxic",
    "obscene",
    "threat",
    "insult",
    "identity_hate",
)
EMBEDDING_SIZE = 32

# Ordinal labels for hazard severity and pair relevance, in ascending order.
HAZARD_CLASSES = ("NORMAL", "GAS_LEAK", "OVERHEAT", "FIRE")
RELEVANCE_GRADES = ("no_relevant", "relevant_minus", "relevant", "relevant_plus")


def csv_schema(table_name: str) -> StructType:
    """Return the table's CSV schema, which excludes array columns."""
    schema = StructType.fromDDL(SCHEMAS[table_name])
    return StructType(
        [field for field in schema if not isinstance(field.dataType, ArrayType)]
    )


def load_table(spark: SparkSession, tables_dir: str, table_name: str) -> DataFrame:
    """Read ``<tables_dir>/<table_name>.parquet`` (file or directory), inferring the schema if not in ``SCHEMAS``."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(f"{tables_dir}/{table_name}.parquet")
