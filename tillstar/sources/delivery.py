"""The delivery columns, which tell when and in what order rows came.

Later stages need them to decide which of two rows is the newer. A sender that knows the true
order should fill them in. Plain files get them here, from the order in which they arrived.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.sources.frames import create_local_df

# Higher is newer, and rows that share it are copies.
SEQUENCE = "seq_no"
LOAD_TIME = "loaded_at"
SOURCE_FILE = "source_file"
DELIVERY_COLUMNS = (SEQUENCE, LOAD_TIME, SOURCE_FILE)

# A stamped number is the file's running number, followed by this many bits for the row's position.
POSITION_BITS = 36
# Text files have no row index. A task reads fewer lines than a block has bytes, so its own count
# added to the block's start rises through the file just as well.
POSITION_IN_FILE = {
    "parquet": "_metadata.row_index",
    "json": "_metadata.file_block_start + monotonically_increasing_id() % (1L << 33)",
}


@dataclass(frozen=True)
class Delivery:
    """One batch of files, oldest first, each as the URI that scans show."""

    uris: Sequence[str]
    files_before: int
    loaded_at: datetime

    def stamp(self, scan: DataFrame, file_format: str) -> DataFrame:
        """Give a scan of these files the delivery columns that it lacks."""
        stamps = {
            SEQUENCE: F.expr(POSITION_IN_FILE[file_format]),
            LOAD_TIME: F.lit(self.loaded_at),
            SOURCE_FILE: F.col("_metadata.file_path"),
        }
        lacking = {
            name: value for name, value in stamps.items() if name not in scan.columns
        }
        if SEQUENCE not in lacking:
            return scan.withColumns(lacking) if lacking else scan
        starts = [
            (uri, n << POSITION_BITS)
            for n, uri in enumerate(self.uris, self.files_before)
        ]
        files = create_local_df(scan.sparkSession, starts, "_uri string, _start bigint")
        return (
            scan.withColumns({**lacking, "_uri": stamps[SOURCE_FILE]})
            .join(files, "_uri", "left")
            .withColumn(SEQUENCE, F.col("_start") + F.col(SEQUENCE))
            .drop("_uri", "_start")
        )
