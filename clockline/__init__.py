"""clockline: Spark jobs for clocked basketball play-by-play logs.

The library ingests raw action feeds into a Parquet event store partitioned by
season and game, reads stores whose files drifted in schema or were damaged,
rebuilds the running score of every period, and measures how the shooting
team's lead changes between a late-period shot and the end of the period,
summarised by clock window.

Every function takes and returns DataFrames (or writes with DataFrameWriter);
the caller owns the SparkSession. Event rows are never collected to the driver.
"""

from clockline.params import LateClockParams, SeasonRange

__all__ = ["LateClockParams", "SeasonRange"]
