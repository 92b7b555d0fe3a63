"""Query test jobs: prepare the replay corpus and plan, then report on and model the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadstone.common.ordering import add_row_number
from loadstone.common.rows import single_row_df, explode_variants
from loadstone.common.scratch import materialize
from loadstone.operators import latency, run_comparison
from loadstone.operators.measurements import (
    SlowThresholds,
    has_zero_results,
    build_run_report,
    build_side_log_entries,
)
from loadstone.operators.query_mining import (
    DEFAULT_COLLECTION,
    format_corpus_line,
    extract_distinct_queries,
    extract_queries,
)
from loadstone.operators.replay import plan_replay
from loadstone.schema import DEFAULT_SEED
from loadstone.sources.table import Table
from loadstone.sources.text_files import write_text


def write_replay_corpus(
    log_lines: DataFrame, folder: str, collection: str = DEFAULT_COLLECTION
) -> DataFrame:
    """Write the distinct logged queries, numbered from 0, to a new folder and return the parsed corpus."""
    numbered = add_row_number(
        extract_distinct_queries(log_lines, collection),
        ["query_text"],
        "query_no",
        start=0,
    )
    return read_replay_corpus(
        write_text(
            numbered.select(format_corpus_line(collection).alias("line")), folder
        ),
        collection,
    )


def read_replay_corpus(
    lines: DataFrame, collection: str = DEFAULT_COLLECTION
) -> DataFrame:
    """Parse corpus lines into ``query_text`` and ``query_no``."""
    numbered = lines.withColumn(
        "query_no", F.substring_index("line", " ", 1).try_cast("bigint")
    )
    return extract_queries(numbered, collection).select("query_text", "query_no")


def write_replay_plan(
    log_lines: DataFrame,
    instances: DataFrame,
    plan_table: Table,
    collection: str = DEFAULT_COLLECTION,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Build a plan to replay the logged queries on the running ``instances`` and write it in send order."""
    queries = extract_distinct_queries(log_lines, collection)
    plan_table.replace(
        plan_replay(queries, instances, collection, seed).orderBy("send_order")
    )
    return plan_table.read()


class SideLogs:
    """Two append-only tables in ``folder`` that log slow and zero-result requests across runs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.slow = Table(spark, f"{folder}/slow")
        self.no_results = Table(spark, f"{folder}/no_results")

    def append(
        self, samples: DataFrame, thresholds: SlowThresholds = SlowThresholds()
    ) -> None:
        """Append slow and zero-result requests to their logs. A request can appear in both."""
        self.slow.append(build_side_log_entries(samples.where(thresholds.is_slow())))
        self.no_results.append(
            build_side_log_entries(samples.where(has_zero_results()))
        )

    def read(self) -> DataFrame:
        """Return the union of both logs, with ``log_name`` identifying each row's source."""
        slow = self.slow.read().select(F.lit("slow").alias("log_name"), "*")
        return slow.union(self.no_results.read().select(F.lit("no_results"), "*"))


def finalize_query_test(
    samples: DataFrame, folder: str, thresholds: SlowThresholds = SlowThresholds()
) -> DataFrame:
    """Append to the side logs in ``folder``, then overwrite and return its ``report`` table."""
    SideLogs(samples.sparkSession, folder).append(samples, thresholds)
    report_table = Table(samples.sparkSession, f"{folder}/report")
    report_table.replace(build_run_report(samples, thresholds))
    return report_table.read()


def train_latency_model(
    samples: DataFrame, requests: DataFrame, model_table: Table
) -> DataFrame:
    """Fit the latency model, write each ``feature`` with its ``coefficient``, and return the predictions."""
    training_data = materialize(latency.build_latency_training_data(samples, requests))
    coefficients = latency.fit_latency_model(training_data)
    coefficient_rows = {
        feature: {
            "coefficient": F.lit(coefficients and coefficients[position]).cast("double")
        }
        for position, feature in enumerate(("constant", *latency.MODEL_FEATURES))
    }
    model_table.replace(
        single_row_df(samples.sparkSession).select(
            explode_variants("feature", coefficient_rows)
        )
    )
    return latency.predict_latency(training_data, coefficients)


def compare_runs(samples: DataFrame, ratios_table: Table) -> DataFrame:
    """Write each query's median latency ratio against the previous run and return a summary per run."""
    runs = materialize(run_comparison.find_baseline_runs(samples))
    ratios_table.replace(run_comparison.compute_query_latency_ratios(samples, runs))
    return run_comparison.summarize_ratios(ratios_table.read(), runs)
