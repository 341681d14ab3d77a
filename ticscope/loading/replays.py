"""Detection of a player's separate runs of the same map within an uploaded file.

Loading merges these runs into one session, which interleaves their samples and inflates the session's distance.
"""

from __future__ import annotations

from functools import reduce
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ticscope.loading.normalise import SESSION_KEY
from ticscope.loading.staging import filter_valid_rows, parse_stored_uploads
from ticscope.operators.sequences import (
    with_running_total,
    with_shifted_columns,
    slice_long_sequences,
)
from ticscope.operators.trajectories import Track, path_lengths
from ticscope.session import materialize
from ticscope.sources.uploads import is_data_line

SEQUENCE_KEY = ["file_name", *SESSION_KEY]
RUN_TRACK = Track(keys=(*SEQUENCE_KEY, "run_no"), row_id="line_no")

# Consecutive lines required to confirm a clock reset; shorter sequences are treated as late-arriving data.
CONFIRMING_LINES = 5


def detect_replay_runs(
    staging_df: DataFrame, confirming_lines: int = CONFIRMING_LINES
) -> DataFrame:
    """Split staging rows into runs and return each run's first line, number, samples, tics and distance.

    ``staging_df`` must include ``file_name`` and ``line_no``. A run starts at a player's first line on
    a map and at every clock reset. A reset is a drop in the tic where the ``confirming_lines`` lines
    starting at the drop are non-decreasing and stay below the maximum tic of the preceding
    ``confirming_lines`` lines.
    """
    tic, order_by = F.col("tic"), ["line_no"]
    lines = slice_long_sequences(
        materialize(staging_df.select(*SEQUENCE_KEY, *RUN_TRACK.sample_order)),
        SEQUENCE_KEY,
        order_by,
    )
    lags = {
        f"before_{offset}": ("tic", offset) for offset in range(1, confirming_lines + 1)
    }
    leads = {
        f"after_{offset}": ("tic", offset) for offset in range(1, confirming_lines)
    }
    lookahead_tics = [tic, *map(F.col, leads)]
    is_non_decreasing = reduce(
        Column.__and__,
        (earlier <= later for earlier, later in pairwise(lookahead_tics)),
    )
    is_reset = (
        (tic < F.col("before_1"))
        & is_non_decreasing
        & (lookahead_tics[-1] < F.greatest(*lags))
    )
    run_start_flag = (F.isnull("before_1") | is_reset).eqNullSafe(True).cast("long")
    shifted = with_shifted_columns(
        materialize(with_shifted_columns(lines, SEQUENCE_KEY, order_by, lags)),
        SEQUENCE_KEY,
        order_by,
        leads,
        ahead=True,
    )
    flagged = materialize(shifted.select(*lines.columns, run_start_flag.alias("opens")))
    numbered = with_running_total(flagged, SEQUENCE_KEY, order_by, "opens", "run_no")
    numbered = materialize(
        numbered.select(*RUN_TRACK.keys, *RUN_TRACK.sample_order, "opens")
    )
    run_starts = numbered.where("opens = 1").select(
        *RUN_TRACK.keys, F.col("line_no").alias("first_line")
    )
    return run_starts.join(
        path_lengths(numbered, RUN_TRACK), list(RUN_TRACK.keys)
    ).select(
        *SEQUENCE_KEY,
        "first_line",
        "run_no",
        "samples",
        "tics",
        F.zeroifnull("dist").alias("dist"),
    )


def run_replay_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Detect each player's separate runs of a map in the valid lines of the uploaded files."""
    return detect_replay_runs(
        filter_valid_rows(
            parse_stored_uploads(spark, folder).where(
                is_data_line() & ~F.col("malformed")
            )
        )
    )
