"""The bias job run as stored stages, as a scheduled batch job would run it.

Each stage is written to a table in the run's workspace and the next stage
reads that table, so every stage boundary cuts lineage (a lost executor only
recomputes the current stage). Drop counts per rule are observed while the
rows are written and stored in an ``expectation_counts`` table.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from streamfeatures.operators.quality import Rule, enforce_observed
from streamfeatures.plans import rides
from streamfeatures.plans.features import CITY_BIAS_DESCRIPTION, publish_stored_features
from streamfeatures.streaming.sinks import Workspace, cluster_for_partitioned_write, set_table_metadata

# Stored tables of the job: name, quality tier, partition column, description.
STAGES = [
    ("rides", "bronze", "city", "complete pairs of a ride's start and its end, stored by city"),
    ("ride_epochs", "silver", None, "paired rides with whole epoch seconds"),
    ("ride_durations", "silver", None, "paired rides with their length in seconds"),
    ("ride_errors", "silver", None, "paired rides with the estimate error"),
    ("city_bias_windows", "silver", None, "mean estimate error per city over 30-minute windows sliding by 1 minute"),
    ("city_bias_latest", "gold", None, "one row per city: the bias of its newest closed window"),
]

COLUMNS = {
    "rides": rides.RIDE_COLUMNS,
    "ride_epochs": rides.EPOCH_COLUMNS,
    "ride_durations": rides.DURATION_COLUMNS,
    "ride_errors": rides.ERROR_COLUMNS,
    "city_bias_windows": ["city", "window_end", "bias"],
    "city_bias_latest": ["city", "latest_bias"],
}
# Table property that holds how many rows failed a stage's rule, by its name.
FAILED_PROPERTY = "rows_failing."


@dataclass
class JobRun:
    workspace: Workspace
    unit: str
    tables: dict[str, str] = field(default_factory=dict)
    violations: dict[str, int] = field(default_factory=dict)


def _store(spark: SparkSession, df: DataFrame, run: JobRun, name: str, rule: Rule | None = None) -> DataFrame:
    """Write one stage, with its tier, description and the rows that failed its rule."""
    tier, partition, description = next((t, p, d) for n, t, p, d in STAGES if n == name)
    table = run.workspace.table(name)
    if partition:
        # Clustered before the rule is observed, so the counting step runs
        # once per row whatever the shuffle does.
        df = cluster_for_partitioned_write(df, [partition])
    observation = None
    if rule:
        df, observation = enforce_observed(df, [rule], f"{name}_rule")
    writer = df.select(*COLUMNS[name]).write.mode("overwrite" if tier == "gold" else "errorifexists").format("parquet")
    if partition:
        writer = writer.partitionBy(partition)
    writer.saveAsTable(table)
    set_table_metadata(spark, table, tier, description)
    if rule:
        failed = int(observation.get.get(rule.name, 0))
        run.violations[rule.name] = failed
        spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('{FAILED_PROPERTY}{rule.name}' = '{failed}')")
    run.tables[name] = table
    return spark.table(table).select(*COLUMNS[name])


def run_city_bias_job(
    spark: SparkSession,
    starts: DataFrame,
    ends: DataFrame,
    workspace: Workspace,
    unit: str = "raw",
    publish: bool = True,
    until: str = "city_bias_latest",
) -> JobRun:
    """Run the stages up to ``until``, storing each; returns the run with its tables and rule counts.

    A run of all stages also stores the counts of all rules. With ``publish``
    the windows table becomes a feature table keyed by city and window_end.
    """
    run = JobRun(workspace, unit)
    steps = {
        "rides": (lambda _: rides.pair_rides(starts, ends), rides.null_columns_rule()),
        "ride_epochs": (rides.with_epochs, rides.timestamps_in_order_rule()),
        "ride_durations": (rides.with_duration, rides.valid_ride_length_rule()),
        "ride_errors": (lambda d: rides.with_error(d, unit), rides.reasonable_difference_rule(unit)),
        "city_bias_windows": (lambda e: rides.bias_windows(e, unit), rides.null_value_rule()),
        "city_bias_latest": (rides.latest_bias, None),
    }
    stored = None
    for name, (build, rule) in steps.items():
        stored = _store(spark, build(stored), run, name, rule)
        if name == "city_bias_windows" and publish:
            publish_stored_features(spark, run.tables[name], ["city", "window_end"], CITY_BIAS_DESCRIPTION)
            run.tables["city_bias_features"] = run.tables[name]
        if name == until:
            break
    else:
        raise ValueError(f"no stage named {until!r}")
    if until == "city_bias_latest":
        rules = rides.drop_rules(unit) + [rides.null_value_rule()]
        counts = spark.createDataFrame(
            [(r.name, r.stage, r.action, run.violations[r.name]) for r in rules],
            "rule string, stage string, action string, violations bigint",
        )
        run.tables["expectation_counts"] = workspace.table("expectation_counts")
        counts.write.format("parquet").saveAsTable(run.tables["expectation_counts"])
    return run


def _stored_stage(spark: SparkSession, data_dir: str, name: str, unit: str, publish: bool = False) -> DataFrame:
    run = run_city_bias_job(spark, *rides.load(spark, data_dir), Workspace(spark, "bias_job"), unit, publish, until=name)
    return spark.table(run.tables[name]).select(*COLUMNS[name])


def store_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze table of complete ride pairs, partitioned by city."""
    return _stored_stage(spark, data_dir, "rides", "raw")


def store_ride_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table of pairs with whole epoch seconds."""
    return _stored_stage(spark, data_dir, "ride_epochs", "raw")


def store_ride_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table of pairs with their length."""
    return _stored_stage(spark, data_dir, "ride_durations", "raw")


def store_ride_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table of pairs with their raw-unit error."""
    return _stored_stage(spark, data_dir, "ride_errors", "raw")


def store_ride_errors_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table of pairs with their error in minutes."""
    return _stored_stage(spark, data_dir, "ride_errors", "minutes")


def store_bias_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in the raw unit; the windows are published as a feature table."""
    run = run_city_bias_job(spark, *rides.load(spark, data_dir), Workspace(spark, "bias_job"), "raw")
    return spark.table(run.tables["city_bias_features"]).select(*COLUMNS["city_bias_windows"])


def store_bias_windows_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver table of windows in minutes."""
    return _stored_stage(spark, data_dir, "city_bias_windows", "minutes")


def store_latest_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold table of each city's newest closed window, raw unit."""
    return _stored_stage(spark, data_dir, "city_bias_latest", "raw")


def store_latest_bias_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold table of each city's newest closed window, in minutes."""
    return _stored_stage(spark, data_dir, "city_bias_latest", "minutes")


def store_expectation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows each rule rejected in one run, stored beside its stage tables."""
    run = run_city_bias_job(spark, *rides.load(spark, data_dir), Workspace(spark, "bias_job"), "raw", publish=False)
    return spark.table(run.tables["expectation_counts"])


def store_rejected_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The side table of pairs that the minute-unit job drops, with the rule each broke."""
    table = Workspace(spark, "rejected_pairs").table("rejected_ride_pairs")
    rides.rejected_ride_pairs(spark, data_dir).write.format("parquet").saveAsTable(table)
    return spark.table(table)


def table_metadata(spark: SparkSession, run: JobRun) -> DataFrame:
    """Tier, partition column and description of each stored stage, read back from the catalog."""
    rows = []
    for name, _, _, _ in STAGES:
        table = run.tables[name]
        props = {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
        parts = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
        rows.append((name, props.get("quality"), parts[0] if parts else None, spark.catalog.getTable(table).description))
    return spark.createDataFrame(
        rows, "table_name string, quality_tier string, partition_column string, description string"
    )
