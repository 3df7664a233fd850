"""File skipping for time-range reads of large Parquet tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweir.functions.clock import HOUR, TimeRangeSet, floor_time
from clickweir.workspace import materialize


class TimeIndex:
    """An index, built once, of the files that contain each hour of a timestamp column.

    Spark does not use Parquet statistics for `timestamp_ntz` columns, and a single outlier would
    make them ineffective anyway. A DataFrame with no input files is treated as a single file.
    """

    def __init__(self, rows: DataFrame, time_col: str):
        self._rows, self._column = rows, time_col
        self._file = F.col("_metadata.file_path") if rows.inputFiles() else F.lit("")
        file_hours = rows.select(
            self._file.alias("file"), floor_time(time_col, HOUR).alias("hour")
        )
        self._hours = materialize(file_hours.distinct())

    def read_during(self, time_ranges: TimeRangeSet) -> DataFrame:
        files_df = (
            self._hours.filter(time_ranges.in_whole(HOUR).covers("hour"))
            .select("file")
            .distinct()
        )
        files = [file for (file,) in files_df.collect()]
        return self._rows.filter(
            self._file.isin(files) & time_ranges.covers(self._column)
        )
