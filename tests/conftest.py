import os
import sys

import numpy as np
import pandas as pd
import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
if ROOT not in sys.path:
    sys.path.insert(0, ROOT)
os.environ["PYTHONPATH"] = ROOT + os.pathsep + os.environ.get("PYTHONPATH", "")


@pytest.fixture(scope="session")
def spark():
    from triagewatch.session import local_session

    s = local_session(cores=4, shuffle_partitions=4, app="triagewatch-tests")
    yield s


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding the sf0.001 / sf0.01 / sf0.1 table folders (TEST_DATA_DIR, no default)."""
    path = os.environ.get("TEST_DATA_DIR")
    if not path:
        pytest.skip("TEST_DATA_DIR is not set")
    return path


def assert_frames_equal(got: pd.DataFrame, want: pd.DataFrame, keys: list[str], atol: float = 1e-9):
    assert sorted(got.columns) == sorted(want.columns), (sorted(got.columns), sorted(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = got.sort_values(keys).reset_index(drop=True)
    w = want[got.columns].sort_values(keys).reset_index(drop=True)
    for c in got.columns:
        x, y = g[c], w[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            ok = np.isclose(x.astype(float), y.astype(float), rtol=1e-9, atol=atol) | (x.isna() & y.isna())
        else:
            ok = (x.astype(object) == y.astype(object)) | (x.isna() & y.isna())
        assert ok.all(), f"column {c} differs:\n{pd.concat([g[keys], x, y], axis=1)[~ok].head()}"
