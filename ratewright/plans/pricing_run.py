"""Pricing pipeline: fit models, score policies and build reports from policy and claim files.

The pipeline has three stages, each of which publishes its results in a single commit:

``prepared``
    the model points, optionally sampled, and the quality checks;
``models``
    the coefficients, fit statistics and convergence report of the three models;
``results``
    model points and scored policies as CSV, all reports, and the portfolio summary, written to
    fixed paths in ``<root>/outputs``. The first two are gzip-compressed if they are large.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from ratewright.functions.hashing import is_train
from ratewright.models.inference import (
    coefficient_table,
    convergence_report,
    fit_with_summaries,
    statistics_table,
)
from ratewright.models.tariff_models import TARIFF_MODELS
from ratewright.models.validation import holdout_errors
from ratewright.operators import indications
from ratewright.operators.extra_columns import EXTRAS_COLUMN, expand_extra_columns
from ratewright.operators.lift import lift
from ratewright.operators.model_points import build_model_points, risk_sort_key
from ratewright.operators.quality import modelling_checks
from ratewright.operators.sampling import draw_sample
from ratewright.operators.scenarios import (
    get_base_multiplier,
    summarise_portfolio_by_scenario,
)
from ratewright.operators.scoring import score
from ratewright.plans.concurrency import run_together
from ratewright.plans.layout import Layout
from ratewright.plans.results import (
    publish_results,
    save_rating_factors,
    save_report,
    save_summary,
)
from ratewright.settings import SAMPLE_SIZE
from ratewright.sources.filesystem import require_paths
from ratewright.sources.model_store import collect_models
from ratewright.sources.scenario_file import read_scenario_file
from ratewright.sources.sizing import sized_for, stored_in_groups
from ratewright.sources.store import Transaction, Version
from ratewright.sources.text_files import write_book_csv
from ratewright.sources.workspace import materialize, scratch_folder

log = logging.getLogger(__name__)

STAGES = ("prepared", "models", "results")
FULL_BOOK = "full"


def run_pricing(
    spark: SparkSession,
    root: str,
    sample_size: int | str = SAMPLE_SIZE,
    resume: bool = False,
    stop_after: str = "results",
    keep_extras: bool = False,
) -> Version:
    """Run the stages through ``stop_after`` and return the version the last stage committed.

    The default is a quick development run. It oversamples policies with claims without
    reweighting, so premiums are overstated; pass ``"full"`` for production prices.

    With ``resume``, a completed stage is skipped if its inputs are unchanged. An interrupted
    stage commits nothing and is rerun.

    ``keep_extras`` passes extra policy file columns through to model points and scored policies.
    """
    size = parse_sample_size(sample_size)
    if stop_after not in STAGES:
        raise ValueError(f"the stages are {', '.join(STAGES)}, not {stop_after!r}")
    layout = Layout(spark, root)
    require_paths(spark, [layout.policies, layout.claims, layout.scenarios])
    scenarios = read_scenario_file(spark, layout.scenarios)

    def run_stage(
        name: str, inputs: list, build: Callable[[Transaction], None]
    ) -> Version:
        store = layout.store(name)
        if (
            resume
            and (latest_version := store.latest()).notes.get("built_from") == inputs
        ):
            log.info("stage %s is complete already", name)
            return latest_version
        with store.commit(built_from=inputs) as draft:
            build(draft)
        log.info("stage %s is complete", name)
        return store.latest()

    book_inputs = [
        layout.fingerprint(layout.policies),
        layout.fingerprint(layout.claims),
        size,
    ]
    prepared = run_stage(
        "prepared",
        [*book_inputs, keep_extras],
        partial(_run_prepare_stage, layout, size, keep_extras),
    )
    if stop_after == "prepared":
        return prepared
    fitted = run_stage("models", [prepared.folders], partial(_run_fit_stage, prepared))
    if stop_after == "models":
        return fitted
    report_inputs = [fitted.folders, layout.fingerprint(layout.scenarios)]
    return run_stage(
        "results",
        report_inputs,
        partial(_run_report_stage, root, prepared, fitted, scenarios),
    )


def parse_sample_size(size: int | str) -> int | None:
    """Return the number of model points to sample, or ``None`` for the full book."""
    if str(size).lower() == FULL_BOOK:
        return None
    if not re.fullmatch(r"[1-9][0-9]*", str(size)):
        raise ValueError(
            f"the sample size must be a positive integer or 'full', not {size!r}"
        )
    return int(size)


def _run_prepare_stage(
    layout: Layout, size: int | None, keep_extras: bool, draft: Transaction
) -> None:
    """Build and write the model points and the QA report.

    The files are parsed once and staged, so sampling, joins and checks read only the columns they
    need. A full book is clustered by risk, so repeated predictions compress well in the exports.
    """
    raw_policies, raw_claims = layout.read_book(keep_extras)
    with (
        scratch_folder(draft.spark, "extract") as staging_dir,
        stored_in_groups(raw_claims, f"{staging_dir}/claims") as claims,
        stored_in_groups(
            raw_policies, f"{staging_dir}/policies", None if size else risk_sort_key()
        ) as policies,
        sized_for(policies),
    ):
        if size:
            df = draw_sample(policies, claims, size)
        else:
            df = build_model_points(policies, claims, by_risk=True)
        points = draft.replace("model_points", df)
        draft.replace("qa_report", modelling_checks(policies, claims, points))


def _run_fit_stage(prepared: Version, draft: Transaction) -> None:
    summaries = fit_with_summaries(
        prepared.read("model_points").filter(is_train()), TARIFF_MODELS
    )
    tables = {
        "glm_coefficients": coefficient_table(draft.spark, summaries),
        "glm_fit_statistics": statistics_table(draft.spark, summaries),
        "convergence": convergence_report(
            draft.spark, [summary.fit for summary in summaries]
        ),
    }
    run_together(
        draft.spark, *(partial(draft.replace, *table) for table in tables.items())
    )


def _run_report_stage(
    root: str,
    prepared: Version,
    fitted: Version,
    scenarios: DataFrame,
    draft: Transaction,
) -> None:
    points = prepared.read("model_points")
    models = collect_models(fitted.read("glm_coefficients"))
    scored = score(points, models, get_base_multiplier(scenarios))
    run_together(
        draft.spark,
        lambda: write_book_csv(
            _prepare_for_export(points), draft.new_path("model_points")
        ),
        lambda: write_book_csv(
            _prepare_for_export(scored), draft.new_path("scored_policies")
        ),
        lambda: save_report(draft, "qa_report", prepared.read("qa_report")),
        lambda: save_report(draft, "model_performance", holdout_errors(points, models)),
        lambda: save_report(draft, "lift_table", lift(scored, reread=True)),
        lambda: _write_cell_reports(draft, scored, scenarios),
        *(
            partial(save_report, draft, name, fitted.read(name))
            for name in fitted.folders
        ),
    )
    publish_results(draft, root)


def _prepare_for_export(df: DataFrame) -> DataFrame:
    """Expand extras into columns, named from the first row since all files share one header."""
    if EXTRAS_COLUMN not in df.columns:
        return df
    names_row = df.select(df[EXTRAS_COLUMN]["name"]).first()
    return expand_extra_columns(df, names_row[0] if names_row else ())


def _write_cell_reports(
    draft: Transaction, scored: DataFrame, scenarios: DataFrame
) -> None:
    """Write the six reports derived from tariff cell aggregates, scanning the book only once."""
    cells = materialize(indications.preaggregate_scored(scored), "cells")
    run_together(
        draft.spark,
        lambda: save_rating_factors(
            draft, indications.compute_one_way_relativities(cells)
        ),
        lambda: save_report(
            draft, "segment_indications", indications.compute_segment_indications(cells)
        ),
        lambda: save_report(
            draft, "scenario_results", summarise_portfolio_by_scenario(cells, scenarios)
        ),
        lambda: save_report(
            draft, "premium_by_area", indications.build_area_chart(cells)
        ),
        lambda: save_report(
            draft, "frequency_by_age", indications.build_age_chart(cells)
        ),
        lambda: save_summary(draft, indications.summarise_portfolio(cells)),
    )
