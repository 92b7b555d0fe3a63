"""Reports on cloud instances: ownership, configuration and counter metrics."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstone.common.ordering import add_group_row_number
from loadstone.common.rows import compute_once
from loadstone.functions.json_values import members, parse_json, get_integer_field
from loadstone.functions.numbers import floor_div
from loadstone.functions.text import substring_after, strip
from loadstone.functions.times import (
    MICROS_PER_SECOND,
    micros_between,
    timestamp_literal,
)

# Placeholders for missing tags in instance listings.
MISSING_TAG_DEFAULTS = {
    "username": "?user?",
    "cluster_name": "?CLUSTER?",
    "name_tag": "?",
}
# The indexing stage's document counters are named with this prefix followed by the collection name.
STAGE_COUNTER_PREFIX = "stage.id.indexer.collection."


def list_running_instances(
    instances: DataFrame, now: datetime, user: str | None = None
) -> DataFrame:
    """List running instances with their uptime at ``now``, numbered in host order within each user and cluster."""
    running = instances.where(
        (F.col("instance_state") == "running") & F.col("launch_time").isNotNull()
    )
    tagged = running.fillna(MISSING_TAG_DEFAULTS)
    if user is not None:
        tagged = tagged.where(F.col("username") == user)
    uptime = floor_div(
        micros_between(F.col("launch_time"), timestamp_literal(now)), MICROS_PER_SECOND
    )
    cluster_cols = ["username", "cluster_name"]
    detail_cols = ["host", "name_tag", "instance_type", "uptime_s"]
    with_uptime = tagged.withColumn("uptime_s", uptime).select(
        "instance_id", *cluster_cols, *detail_cols
    )
    numbered = add_group_row_number(
        with_uptime,
        cluster_cols,
        [F.asc_nulls_last("host"), "instance_id"],
        "position",
        "members",
    )
    return numbered.select(
        "instance_id",
        *cluster_cols,
        (F.col("position") - 1).alias("member_no"),
        "members",
        *detail_cols
    )


def parse_effective_settings(instances: DataFrame) -> DataFrame:
    """Parse each instance's ``KEY=VALUE`` file, keeping the last non-empty assignment for each setting."""
    lines = instances.select(
        "instance_id", F.posexplode(F.split("env_text", "\n")).alias("line_no", "line")
    )
    assignment = F.regexp_replace(strip("line"), "^export ", "")
    parsed = compute_once(
        lines.where(~strip("line").startswith("#")),
        setting_name=strip(F.substring_index(assignment, "=", 1)),
        value=strip(substring_after(assignment, "=")),
    )
    effective_value = F.regexp_replace(F.max_by("value", "line_no"), r'^"|"\z', "")
    valid_settings = parsed.where(
        (F.col("setting_name") != "") & (F.col("value") != "")
    )
    return valid_settings.groupBy("instance_id", "setting_name").agg(
        effective_value.alias("setting_value")
    )


def roll_up_stage_counters(
    instances: DataFrame, prefix: str = STAGE_COUNTER_PREFIX
) -> DataFrame:
    """Sum document counters per cluster and collection, and count the reporting and active hosts."""
    counters = instances.where(F.col("cluster_name").isNotNull()).select(
        "cluster_name",
        F.explode(members(parse_json("metrics_json"), "$.counters")).alias(
            "name", "counter"
        ),
    )
    stage_counts = compute_once(
        counters.where(F.col("name").startswith(prefix)),
        count=get_integer_field(F.col("counter"), "$.count"),
    )
    return (
        stage_counts.where(F.col("count").isNotNull())
        .groupBy(
            "cluster_name",
            F.substr("name", F.lit(len(prefix) + 1)).alias("collection_name"),
        )
        .agg(
            F.sum("count").alias("docs_processed"),
            F.count("*").alias("hosts_reporting"),
            F.count_if(F.col("count") > 0).alias("hosts_active"),
        )
    )
