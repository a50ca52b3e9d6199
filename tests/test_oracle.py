"""Every job with a fixed answer against its DuckDB SQL, on small and on odd tables."""

import os

import pytest

from oracle_compare import compare
from pedalcube.oracle import ORACLE_SQL

NAMES = sorted(ORACLE_SQL)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_oracle_small(spark, data_dir, name):
    assert compare(spark, f"{data_dir}/sf0.001", name) is None


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_oracle_odd(spark, data_dir, name):
    folder = f"{data_dir}/odd"
    if not os.path.isdir(folder):
        pytest.skip("no odd tables")
    assert compare(spark, folder, name) is None
