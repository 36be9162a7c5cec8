"""Names, schemas, readers and writers for the results of a pricing run."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from ratewright.operators.scenarios import POSITION_COLUMN
from ratewright.sources.filesystem import FileSystem
from ratewright.sources.outputs import publish_outputs
from ratewright.sources.store import Transaction, Version
from ratewright.sources.text_files import (
    read_csv,
    read_json_object,
    write_csv,
    write_json_object,
)
from ratewright.sources.workspace import create_work_dir

OUTPUTS_DIR = "outputs"
RATING_FACTORS = "rating_factors"
PORTFOLIO_SUMMARY = "portfolio_summary"

# Policy-level results, which are published as directories of CSV part files.
POLICY_RESULTS = ("model_points", "scored_policies")

_OUTPUT_FILES = {
    PORTFOLIO_SUMMARY: "portfolio_summary.json",
    "segment_indications": "segment_rate_indications.csv",
    "lift_table": "lift_chart_data.csv",
}

_SEGMENT_MEASURES = """policies bigint, exposure double, claim_count double,
    observed_frequency double, observed_pure_premium double, predicted_frequency double,
    predicted_severity double, selected_pure_premium double, technical_premium double"""

REPORT_COLUMNS = {
    RATING_FACTORS: """rating_variable string, rating_level string, policies bigint,
        exposure double, observed_frequency double, observed_pure_premium double,
        selected_pure_premium double, relativity double""",
    "model_performance": "model_label string, target string, mae double, rmse double",
    "qa_report": "check_name string, check_value bigint, status string",
    "segment_indications": f"""driv_age_band string, area string, veh_power_band string,
        {_SEGMENT_MEASURES}, sort_position int""",
    "lift_table": f"decile int, {_SEGMENT_MEASURES}",
    "scenario_results": """scenario string, description string, expense_load double,
        target_loss_ratio double, profit_load double, loss_trend double,
        portfolio_selected_pure_premium double, portfolio_technical_premium double""",
    "premium_by_area": """area string, exposure double, selected_pure_premium double,
        sort_position int""",
    "frequency_by_age": """driv_age_band string, exposure double, observed_frequency double,
        predicted_frequency double, sort_position int""",
}

SUMMARY_COLUMNS = """rows_modelled bigint, total_exposure double, total_claims_recorded double,
    total_claim_amount double, portfolio_observed_frequency double,
    portfolio_observed_pure_premium double, portfolio_selected_pure_premium double,
    portfolio_technical_premium double, note string"""


def save_report(draft: Transaction, name: str, report: DataFrame) -> None:
    """Write a small report as one CSV file, sorted by ``sort_position`` or else by all columns.

    The scenario position column is used only for sorting and is dropped before writing.
    """
    write_csv(
        _to_sorted_single_partition(report).drop(POSITION_COLUMN), draft.new_path(name)
    )


def publish_report(
    report: DataFrame, root: str, folder: str, filename: str
) -> DataFrame:
    """Overwrite ``<root>/<folder>/<filename>`` with a small CSV report, and read it back."""
    spark = report.sparkSession
    staging_path = f"{create_work_dir(spark, folder)}/rows"
    write_csv(_to_sorted_single_partition(report), staging_path)
    with publish_outputs(spark, root, folder) as outputs:
        outputs.add_file(filename, staging_path)
    return read_csv(spark, f"{root}/{folder}/{filename}", report.schema)


def get_output_filename(name: str) -> str:
    """Return the filename of a single-file result in the output directory."""
    return _OUTPUT_FILES.get(name, f"{name}.csv")


def publish_results(draft: Transaction, root: str) -> None:
    """Publish all results to fixed paths in ``<root>/outputs``, a sibling of ``draft``'s store."""
    with publish_outputs(draft.spark, root, OUTPUTS_DIR) as outputs:
        for name in list(draft.folders):
            if name in POLICY_RESULTS:
                outputs.add_folder(name, draft.path(name))
                draft.folders[name] = [f"../{OUTPUTS_DIR}/{name}"]
            elif name == RATING_FACTORS:
                folder = draft.path(name)
                for entry in FileSystem(draft.spark, folder).names_in(folder):
                    if variable := entry.partition("=")[2]:
                        outputs.add_file(f"{name}_{variable}.csv", f"{folder}/{entry}")
            else:
                outputs.add_file(get_output_filename(name), draft.path(name))


def save_rating_factors(draft: Transaction, factors: DataFrame) -> None:
    """Write one CSV file per rating variable, sorted by descending exposure."""
    partitioned_df = factors.withColumn("variable", col("rating_variable")).repartition(
        "variable"
    )
    sorted_df = partitioned_df.sortWithinPartitions(
        "variable", desc("exposure"), "rating_level"
    )
    write_csv(sorted_df, draft.new_path(RATING_FACTORS), split_by="variable")


def save_summary(draft: Transaction, summary: DataFrame) -> None:
    """Write the portfolio summary as one JSON object."""
    write_json_object(summary, draft.new_path(PORTFOLIO_SUMMARY))


def read_report(version: Version, name: str) -> DataFrame:
    """Read a saved CSV report using its declared schema."""
    return read_csv(version.spark, version.path(name), REPORT_COLUMNS[name])


def read_summary(version: Version) -> DataFrame:
    """Read the saved portfolio summary using its declared schema."""
    return read_json_object(
        version.spark, version.path(PORTFOLIO_SUMMARY), SUMMARY_COLUMNS
    )


def _to_sorted_single_partition(report: DataFrame) -> DataFrame:
    sort_columns = (
        ["sort_position"] if "sort_position" in report.columns else report.columns
    )
    return report.repartition(1).sortWithinPartitions(*sort_columns)
