"""The backfill job: one profile per analyst and day from the days before it, and all scores by them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from triagewatch import schema as S
from triagewatch.operators import backfill as B
from triagewatch.operators import frames
from triagewatch.operators import scoring as SC
from triagewatch.session import materialize
from triagewatch.sources import sinks


def backfill_scores(clean: DataFrame, out_dir: str, days: int = B.PROFILE_DAYS) -> DataFrame:
    """Write ``profiles`` and ``scores`` in place of those of an earlier run; returns the scores."""
    widths = materialize(frames.block_widths(clean, S.WINDOW_MINUTES))
    signals = materialize(SC.frame_signals(clean, block_minutes=widths))
    profiles = sinks.write_table(B.profiles_before(B.daily_moments(signals), days), os.path.join(out_dir, "profiles"))
    # the write samples its input to cut it into ranges, so the scores are computed before
    return sinks.write_by_date(materialize(B.backfill_scores(signals, profiles)), os.path.join(out_dir, "scores"))
