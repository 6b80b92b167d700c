"""Check each job that has a reference SQL statement against it, on sample, edge-case and empty tables.

The edge-case tables run with low thresholds to exercise the salted, range-partitioned and shuffle code paths.
"""

import importlib

import pytest

from farehouse.queries import all_jobs, star, star_sql
from farehouse.queries.sql import cleaned
from farehouse.schema import TIMESTAMP_COLUMNS
from farehouse.star import DIMENSIONS
from tests.support import assert_rows_equal, sorted_rows, run_sql


def jobs_with_sql():
    for path, job in all_jobs().items():
        topic, name = path.split(".")
        statements = (
            {}
            if topic == "models"
            else vars(importlib.import_module(f"farehouse.queries.{topic}_sql"))
        )
        for constant, covers_all_columns in (
            (name.upper(), True),
            (f"{name.upper()}_VALUES", False),
        ):
            if constant in statements:
                yield pytest.param(
                    job, statements[constant], covers_all_columns, id=name
                )


def assert_valid_surrogate_key(result, key, data_dir):
    """Assert that a surrogate key is non-null and either unique or one-to-one with the dimension's natural key."""
    assert result[key].null_count == 0
    dimension = next((dim for dim in DIMENSIONS if dim.key == key), None)
    if dimension is None or "trip_id" not in result.column_names:
        scoped_keys = result.select(
            [name for name in ("side", "dimension", key) if name in result.column_names]
        )
        assert len(set(sorted_rows(scoped_keys))) == result.num_rows
        return
    # A repaired star schema, identified by its new_members column, compares timestamps at second precision.
    timestamp_template = (
        "date_trunc('second', {})" if "new_members" in result.column_names else "{}"
    )
    key_exprs = (
        timestamp_template.format(name) if name in TIMESTAMP_COLUMNS else cleaned(name)
        for name in dimension.natural
    )
    trips = run_sql(
        data_dir, f"SELECT trip_id, {', '.join(key_exprs)} FROM silver_trips"
    )
    natural_keys = {row[0]: row[1:] for row in sorted_rows(trips)}
    key_pairs = {
        (surrogate, natural_keys[trip_id])
        for trip_id, surrogate in sorted_rows(result.select(["trip_id", key]))
    }
    assert (
        len(key_pairs)
        == len({surrogate for surrogate, _ in key_pairs})
        == len({natural for _, natural in key_pairs})
    )


@pytest.mark.background
@pytest.mark.parametrize(("job", "statement", "whole"), list(jobs_with_sql()))
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_job_matches_sql(request, job_results, tables, job, statement, whole):
    data_dir = request.getfixturevalue(tables)
    actual = job_results[job, tables].result()
    expected = run_sql(data_dir, statement)

    surrogate_keys = [
        name for name in actual.column_names if name not in expected.column_names
    ]
    assert bool(surrogate_keys) != whole
    comparable = actual.drop_columns(surrogate_keys)
    assert comparable.column_names == expected.column_names
    assert [dtype.id for dtype in comparable.schema.types] == [
        dtype.id for dtype in expected.schema.types
    ]
    assert_rows_equal(comparable, expected)
    for key in surrogate_keys:
        assert_valid_surrogate_key(actual, key, data_dir)


@pytest.mark.background
@pytest.mark.parametrize("job", [star.star_repair])
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_star_repair_preserves_smallest_inherited_keys(
    request, job_results, tables, job
):
    repaired = {
        fact["trip_id"]: fact for fact in job_results[job, tables].result().to_pylist()
    }
    for inherited in run_sql(
        request.getfixturevalue(tables), star_sql.INHERITED_KEYS
    ).to_pylist():
        assert all(
            repaired[inherited["trip_id"]][name] == key
            for name, key in inherited.items()
            if key is not None
        )
