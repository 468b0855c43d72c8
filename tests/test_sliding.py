"""Sliding windows against a count by hand, and rows on their way to tables by date."""

from pyspark.sql import functions as F

from tests.fixtures import log_frame, log_row
from triagewatch.operators import cleaning as C
from triagewatch.sources import sinks


def test_columns_are_finished_after_rows_have_moved(spark, tmp_path):
    clean = C.clean_log(log_frame(spark, [log_row(analyst="A1", alert=f"X{i}") for i in range(3)]))
    seen = []

    def finish(rows):
        seen.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return rows.select("alert_id", "closure_ts", "analyst_id", F.lit(1).alias("one"))

    table = sinks.write_by_date(clean, str(tmp_path / "log"), finish)
    assert table.columns == ["alert_id", "closure_ts", "analyst_id", "one"] and table.count() == 3
    assert "RepartitionByExpression" in seen[-1]
