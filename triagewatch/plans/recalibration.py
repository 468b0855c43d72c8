"""The recalibration job: learn error rates from overturned closures and correct every alert's predicted one."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from triagewatch import schema as S
from triagewatch.operators import error_rates as ER
from triagewatch.session import materialize
from triagewatch.sources import sinks


def recalibrate_errors(scores: DataFrame, valid: DataFrame, out_dir: str) -> DataFrame:
    """Write the ``calibration`` by score, and all alerts with their ``corrected`` probability; returns the first.

    ``valid`` has all valid versions of the alerts in ``scores``.
    """
    rows = materialize(ER.outcomes(scores, valid))
    curve = sinks.write_table(ER.error_curve(rows), os.path.join(out_dir, "calibration"))
    # one row for each of the 101 whole scores at most
    corrected = rows.join(F.broadcast(curve.select("point", "calibrated_hep")), "point")
    sinks.write_by_date(corrected.select(*S.ROW_COLUMNS, "afi_score", "error_percent", "calibrated_hep"),
                        os.path.join(out_dir, "corrected"))
    return curve
