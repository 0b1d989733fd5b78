"""Reports on the run log, which has one row per attempt at a stage of a workflow execution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickflow.functions.times import seconds_between, utc_date
from tickflow.operators.joins import find_hot_keys, join_per_key
from tickflow.operators.order_statistics import exact_medians
from tickflow.session import materialize

STAGES = ("ingest", "curate", "copy", "merge")
SUCCEEDED = "SUCCEEDED"


def runtime_seconds() -> Column:
    """Return a run's duration in seconds, or null if it has not ended or `ended_at` precedes `started_at`."""
    return F.when(
        F.col("ended_at") >= F.col("started_at"),
        seconds_between("started_at", "ended_at"),
    )


def filter_successful_curate_runs(runs_df: DataFrame) -> DataFrame:
    """Return the successful runs of the curate stage."""
    return runs_df.filter(
        (F.col("stage") == "curate") & (F.col("run_state") == SUCCEEDED)
    )


def summarize_stages(runs_df: DataFrame) -> DataFrame:
    """Aggregate attempts, failures, timeouts, retries, and median and maximum runtime per job, stage and day."""
    group_keys = ["job_name", "stage", "run_date"]
    runtimes_df = runs_df.withColumns(
        {"run_date": utc_date("started_at"), "seconds": runtime_seconds()}
    )
    counts_df = runtimes_df.groupBy(*group_keys).agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(F.col("run_state").isin("FAILED", "ABORTED")).alias("failures"),
        F.count_if(F.col("run_state") == "TIMED_OUT").alias("timeouts"),
        F.count("retry_of").alias("retries"),
        F.max("seconds").alias("max_seconds"),
    )
    return counts_df.join(
        exact_medians(runtimes_df, group_keys, "seconds", "median_seconds"),
        group_keys,
        "left",
    ).select(
        *group_keys,
        "runs",
        "failures",
        "timeouts",
        "retries",
        "median_seconds",
        "max_seconds",
    )


def summarize_executions(runs_df: DataFrame) -> DataFrame:
    """Report each execution's duration and the first stage that is missing or whose latest run did not succeed."""
    attempt = F.struct("started_at", "run_id", "run_state")
    latest_states = [
        F.coalesce(
            F.max(F.when(F.col("stage") == stage, attempt))["run_state"],
            F.lit("MISSING"),
        ).alias(stage)
        for stage in STAGES
    ]
    executions_df = runs_df.groupBy("execution_id").agg(
        F.count(F.lit(1)).alias("run_count"),
        F.min("started_at").alias("started_at"),
        F.when(F.every(F.col("ended_at").isNotNull()), F.max("ended_at")).alias(
            "ended_at"
        ),
        *latest_states,
    )
    return executions_df.select(
        "execution_id",
        "run_count",
        "started_at",
        "ended_at",
        seconds_between("started_at", "ended_at").alias("duration_seconds"),
        F.coalesce(
            *(F.when(F.col(stage) != SUCCEEDED, stage) for stage in STAGES)
        ).alias("stuck_stage"),
        F.coalesce(
            *(F.nullif(stage, F.lit(SUCCEEDED)) for stage in STAGES), F.lit(SUCCEEDED)
        ).alias("outcome"),
    )


def detect_load_races(runs_df: DataFrame) -> DataFrame:
    """Return the copy runs that started before any curate run in their execution succeeded, with `early_seconds`."""
    curated_df = (
        filter_successful_curate_runs(runs_df)
        .groupBy("execution_id")
        .agg(F.min("ended_at").alias("curated_at"))
    )
    return (
        join_per_key(
            runs_df.filter(F.col("stage") == "copy"),
            curated_df,
            ["execution_id"],
            "left",
        )
        .filter(
            F.col("curated_at").isNull() | (F.col("curated_at") > F.col("started_at"))
        )
        .select("run_id", "execution_id", "job_name", "started_at", "curated_at")
        .withColumn("early_seconds", seconds_between("started_at", "curated_at"))
    )


def resolve_retry_chains(runs_df: DataFrame) -> DataFrame:
    """Return each run's attempt number, along with its retry chain's first run, size and success flag.

    A run's parent is the run referenced by `retry_of`, provided that run is in the log and started earlier.
    """
    retries_df = _resolve_first_attempts(runs_df)
    attempts_df = runs_df.join(retries_df, "run_id", "left").select(
        "run_id",
        F.coalesce("ancestor", "run_id").alias("first_run_id"),
        (F.zeroifnull("steps") + 1).alias("attempt"),
        "run_state",
    )
    chains_df = attempts_df.groupBy("first_run_id").agg(
        F.count(F.lit(1)).alias("chain_runs"),
        F.bool_or(F.col("run_state") == SUCCEEDED).alias("chain_succeeded"),
    )
    return join_per_key(
        attempts_df.drop("run_state"),
        chains_df,
        ["first_run_id"],
        hot=find_hot_keys(retries_df, ["ancestor"]),
    )


def _resolve_first_attempts(runs_df: DataFrame) -> DataFrame:
    """Find the first attempt (`ancestor`) and the distance to it (`steps`) for each run that has a parent.

    Uses pointer jumping, so a chain of n retries takes about log2(n) iterations.
    """
    parents_df = runs_df.select(
        F.col("run_id").alias("retry_of"),
        F.col("started_at").alias("parent_started_at"),
    )
    links_df = (
        join_per_key(
            runs_df.filter(F.col("retry_of").isNotNull()), parents_df, ["retry_of"]
        )
        .filter(F.col("parent_started_at") < F.col("started_at"))
        .select(
            "run_id",
            F.col("retry_of").alias("ancestor"),
            F.lit(1).alias("steps"),
            F.lit(True).alias("moved"),
        )
    )
    links_df = materialize(links_df, "retry-links")
    while not links_df.filter("moved").isEmpty():
        ancestors_df = links_df.select(
            F.col("run_id").alias("ancestor"),
            F.struct("ancestor", "steps").alias("onward"),
        )
        updated_df = join_per_key(
            links_df.filter("moved"), ancestors_df, ["ancestor"], "left"
        ).select(
            "run_id",
            F.coalesce("onward.ancestor", "ancestor").alias("ancestor"),
            (F.col("steps") + F.zeroifnull("onward.steps")).alias("steps"),
            F.col("onward").isNotNull().alias("moved"),
        )
        links_df = materialize(
            updated_df.unionByName(links_df.filter(~F.col("moved"))), "retry-links"
        )
    return links_df.drop("moved")
