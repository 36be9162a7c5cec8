"""Result comparison helpers and single-node reference implementations."""

from __future__ import annotations

import hashlib
import re

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from ratewright.settings import MODEL_FACTORS
from ratewright.sources.schemas import TABLE_SCHEMAS


def run_duckdb(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in TABLE_SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert equal columns, types and rows, ignoring row order and float rounding error."""
    left, right = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert [(c.name, c.type) for c in left.schema] == [
        (c.name, c.type) for c in right.schema
    ]
    assert left.num_rows == right.num_rows
    left, right = _sort_for_comparison(left), _sort_for_comparison(right)
    for name in left.column_names:
        if pa.types.is_floating(left[name].type):
            assert left[name].is_null() == right[name].is_null(), name
            np.testing.assert_allclose(
                left[name], right[name], tolerance, 1e-8, err_msg=name
            )
        else:
            assert left[name] == right[name], name


def _sort_for_comparison(table: pa.Table) -> pa.Table:
    """Sort by non-float columns, then by float columns cast to float32 to ignore rounding error."""
    float_columns = [
        column.name for column in table.schema if pa.types.is_floating(column.type)
    ]
    sort_keys = table.drop_columns(float_columns).to_pydict()
    sort_keys |= {name: table[name].cast(pa.float32()) for name in float_columns}
    sort_keys["_row"] = np.arange(table.num_rows)
    return table.take(
        pa.table(sort_keys).sort_by([(name, "ascending") for name in sort_keys])["_row"]
    )


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_keys(df: DataFrame, scan_pattern: str) -> list[str]:
    """Return the first key of the next hash shuffle for each file scan matching the pattern."""
    keys, keys_by_depth = [], {}
    for line in get_physical_plan(df).splitlines():
        node = line.lstrip(" :+-")
        depth = len(line) - len(node)
        keys_by_depth = {
            level: key for level, key in keys_by_depth.items() if level < depth
        }
        if exchange := re.match(r"Exchange hashpartitioning\((\w+)", node):
            keys_by_depth[depth] = exchange[1]
        elif (
            node.startswith("FileScan")
            and re.search(scan_pattern, node)
            and keys_by_depth
        ):
            keys.append(keys_by_depth[max(keys_by_depth)])
    return keys


def collect_by_key(df: DataFrame, key: str) -> dict:
    return {row[key]: row for row in df.collect()}


def to_pandas_with_folds(model_points_df: DataFrame) -> pd.DataFrame:
    """Return the ratable model points as a pandas DataFrame with a ``fold`` column."""
    table = model_points_df.toArrow()
    ids = ("" if id_ is None else id_ for id_ in table["policy_id"].to_pylist())
    digests = (hashlib.md5(f"split:42:{id_}".encode()).hexdigest() for id_ in ids)
    pdf = table.to_pandas().assign(
        fold=[1 + int(digest[0], 16) // 4 for digest in digests]
    )
    return pdf.dropna(
        subset=[*(factor.name for factor in MODEL_FACTORS), "log_density"]
    )


def build_dense_design_matrix(pdf: pd.DataFrame) -> pd.DataFrame:
    columns = {"intercept": 1.0, "log_density": pdf["log_density"]}
    for factor in MODEL_FACTORS:
        observed_levels = [
            level for level in factor.levels if (pdf[factor.name] == level).any()
        ]
        columns |= {
            f"{factor.name}={level}": pdf[factor.name] == level
            for level in observed_levels[1:]
        }
    return pd.DataFrame(columns).astype(float)


def fit_reference_glm(
    x: pd.DataFrame, y: pd.Series, weight: pd.Series, power: float
) -> pd.Series:
    """Fit a log-link GLM by damped Fisher scoring. Slow, but independent of the library solver."""
    matrix = x.to_numpy()
    y = y.to_numpy()
    weight = weight.to_numpy()
    beta = np.zeros(matrix.shape[1])
    beta[0] = np.log(np.average(y, weights=weight))
    for _ in range(5000):
        mean = np.exp(matrix @ beta)
        weighted = matrix.T * (weight * mean ** (2 - power))
        step = np.linalg.solve(weighted @ matrix, weighted @ (y / mean - 1))
        beta += step / max(2, np.abs(step).max())
        if np.abs(step).max() < 1e-11:
            return pd.Series(beta, x.columns)
    raise AssertionError("the dense fit did not converge")


def get_model_inputs(
    pdf: pd.DataFrame, model_name: str
) -> tuple[pd.DataFrame, pd.Series, pd.Series, float]:
    """Return the rows, response, weight and variance power for one of the three pricing models."""
    if model_name == "severity":
        pdf = pdf[(pdf["claim_amount"] > 0) & (pdf["claim_nb"] > 0)]
        return pdf, pdf["avg_claim_amount"], pdf["claim_nb"].clip(lower=1), 2.0
    return (
        pdf,
        pdf[model_name],
        pdf["exposure"],
        1.0 if model_name == "frequency" else 1.5,
    )


def fit_reference_model(pdf: pd.DataFrame, model_name: str) -> pd.Series:
    pdf, *glm_args = get_model_inputs(pdf, model_name)
    return fit_reference_glm(build_dense_design_matrix(pdf), *glm_args)


def predict_reference_glm(pdf: pd.DataFrame, coefficients: pd.Series) -> pd.Series:
    eta = (
        coefficients["intercept"]
        + coefficients.get("log_density", 0) * pdf["log_density"]
    )
    for factor in MODEL_FACTORS:
        eta = eta + (factor.name + "=" + pdf[factor.name]).map(coefficients).fillna(0)
    return np.exp(eta)


def poisson_deviance(actual: pd.Series, expected: pd.Series) -> float:
    log_ratio = np.log(actual.where(actual > 0, 1) / expected)
    return float(2 * (actual * log_ratio - actual + expected).sum())
