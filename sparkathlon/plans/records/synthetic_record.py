"""Generate seeded synthetic training requests in five data formats by sampling values from existing records."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkathlon.functions.columns import constant
from sparkathlon.functions.hashing import (
    DEFAULT_SEED,
    random_bits,
    random_choice,
    random_index,
)
from sparkathlon.functions.json_text import json_string, parse_object_fields
from sparkathlon.functions.record_writing import FORMATS, serialize_record
from sparkathlon.operators.joins import lookup_join
from sparkathlon.operators.ordering import with_row_number
from sparkathlon.operators.sampling import generate_draw_ids
from sparkathlon.plans.job import JobResult, create_job_dirs
from sparkathlon.runtime import materialize, create_local_df
from sparkathlon.sources.json_files import read_json_lines, write_json_lines
from sparkathlon.sources.tables import load_table
from sparkathlon.sources.text_records import write_lines

# The supported fields, each with placeholder values to use when the source records have none.
FALLBACK_VALUES = {
    "name": ("Ada Example", "Noor Sample"),
    "age": (27, 54),
    "email": ("ada@mail.example", "noor@post.example"),
    "city": ("Northbridge", "Lakeside"),
    "country": ("Freedonia", "Sylvania"),
    "occupation": ("Baker", "Glazier"),
    "phone": ("+999-555-0100", "+999-555-0199"),
    "score": (41.5, 88.25),
}
LEAST_FIELDS, MOST_FIELDS = 2, 6
PROMPT_PREFIXES = [
    "Write %s for ",
    "Turn this into %s: ",
    "Give me a %s record in which ",
    "Format as %s, please: ",
]
CLAUSE_VERBS = [" is ", ": ", " = ", " equals "]
CLAUSE_SEPARATORS = [", ", "; ", " and "]

_RECORD_KEY = ("format_name", "record_no")


def build_value_pools(source_records: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    """Return each field's distinct values, with their ``kind`` and zero-based index ``place``, and the pool sizes."""
    fields = source_records.select(F.inline(parse_object_fields("fields")))
    values = materialize(
        fields.filter(
            F.col("name").isin(*FALLBACK_VALUES) & F.isnotnull("value")
        ).distinct()
    )
    pool_sizes = dict(values.groupBy("name").count().collect())
    fallback_pools = {
        name: pool for name, pool in FALLBACK_VALUES.items() if name not in pool_sizes
    }
    fallback_rows = (
        (name, str(value), "string" if isinstance(value, str) else "number")
        for name, pool in fallback_pools.items()
        for value in pool
    )
    values = values.unionByName(
        create_local_df(source_records.sparkSession, fallback_rows, values.schema)
    )
    pools = materialize(
        with_row_number(values, "place", ["value", "kind"], ["name"], start=0)
    )
    return pools, pool_sizes | {
        name: len(pool) for name, pool in fallback_pools.items()
    }


def _sample_field_names(seed: int) -> Column:
    """Sample a record's field names by shuffling all names and taking a prefix of random length."""
    keyed_names = (
        F.struct(random_bits(name, *_RECORD_KEY, seed=seed), F.lit(name).alias("name"))
        for name in FALLBACK_VALUES
    )
    num_fields = LEAST_FIELDS + random_index(
        MOST_FIELDS - LEAST_FIELDS + 1, "count", *_RECORD_KEY, seed=seed
    ).cast("int")
    return F.slice(F.sort_array(F.array(*keyed_names))["name"], 1, num_fields)


def _build_prompt(seed: int) -> Column:
    def sample_option(options: list[str], stream: str, *keys: Column) -> Column:
        return random_choice(F.lit(options), stream, *_RECORD_KEY, *keys, seed=seed)

    def build_clause(field: Column) -> Column:
        name = random_choice(
            F.array(field["name"], F.initcap(field["name"])),
            "case",
            *_RECORD_KEY,
            seed=seed,
        )
        return F.concat(
            name, sample_option(CLAUSE_VERBS, "verb", field["name"]), field["value"]
        )

    clauses = F.call_function(
        "array_join",
        F.transform("fields", build_clause),
        sample_option(CLAUSE_SEPARATORS, "joiner"),
    )
    return F.concat(
        F.replace(
            sample_option(PROMPT_PREFIXES, "opening"),
            F.lit("%s"),
            F.upper("format_name"),
        ),
        clauses,
    )


def generate_synthetic_records(
    source_records: DataFrame, counts: Mapping[str, int], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate ``counts`` records per format. Random choices hash the record key, so tasks are independent."""
    if unknown_formats := sorted(set(counts) - set(FORMATS)):
        raise ValueError(
            f"unknown formats {unknown_formats}; choose from {list(FORMATS)}"
        )
    spark = source_records.sparkSession
    pools, pool_sizes = build_value_pools(source_records)
    pool_size = constant(pool_sizes, "map<string,bigint>")[F.col("name")]
    record_key_dfs = (
        generate_draw_ids(spark, counts[name], "record_no").withColumn(
            "format_name", F.lit(name)
        )
        for name in counts
    )
    sampled_fields = (
        reduce(DataFrame.unionByName, record_key_dfs)
        .select(
            *_RECORD_KEY, F.posexplode(_sample_field_names(seed)).alias("slot", "name")
        )
        .withColumn(
            "place", random_index(pool_size, "value", *_RECORD_KEY, "name", seed=seed)
        )
    )
    fields = F.sort_array(
        F.collect_list(F.struct("slot", "name", "value", "kind"))
    ).alias("fields")
    records = (
        lookup_join(sampled_fields, pools, ["name", "place"])
        .groupBy(*_RECORD_KEY)
        .agg(fields)
    )
    return records.select(
        *_RECORD_KEY,
        serialize_record("fields", F.lit("json")).alias("field_json"),
        _build_prompt(seed).alias("prompt_text"),
        serialize_record("fields", "format_name", escape_controls=True).alias(
            "target_text"
        ),
    )


def run(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    seed: int = DEFAULT_SEED,
    total: int | None = None,
    counts: dict[str, int] | None = None,
) -> JobResult:
    """Read source records from the ``fields`` key of JSON Lines input and write shuffled JSON Lines to ``records``.

    ``counts`` sets the number of records per format. Without it, ``total`` (by default the number of source
    records) is divided evenly among the formats, rounding up.
    """
    source_records = read_json_lines(spark, input_dir, "fields string")
    if not counts:
        counts = dict.fromkeys(
            FORMATS,
            math.ceil(
                (source_records.count() if total is None else total) / len(FORMATS)
            ),
        )
    records = materialize(generate_synthetic_records(source_records, counts, seed))
    json_values = map(json_string, ("prompt_text", "target_text", "format_name"))
    line = F.format_string(
        '{"input": %s, "output": %s, "format": %s, "fields": %s}',
        *json_values,
        "field_json",
    )
    write_lines(
        records,
        f"{output_dir}/records",
        line,
        [random_bits("shuffle", *_RECORD_KEY, seed=seed), *_RECORD_KEY],
    )
    return JobResult(records)


def synthetic_record_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate roughly as many synthetic requests as there are samples, each with a record, prompt and target reply."""
    input_dir, output_dir = create_job_dirs(spark, "synthetic")
    write_json_lines(
        load_table(spark, tables_dir, "format_samples").selectExpr(
            "field_json AS fields"
        ),
        input_dir,
    )
    return run(spark, input_dir, output_dir).rows
