"""Split an archive into batches to simulate incremental delivery."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def split_by_arrival(
    archive: DataFrame, arrival_col: str, num_batches: int
) -> list[DataFrame]:
    """Split ``archive`` into consecutive equal-width ranges of a time or sequence number column."""
    min_arrival, max_arrival = archive.agg(
        F.min(arrival_col), F.max(arrival_col)
    ).first()
    if min_arrival is None:
        return [archive] * num_batches
    data_type = archive.schema[arrival_col].dataType
    batches, remaining = [], archive
    for i in range(1, num_batches):
        upper_bound = lit(
            str(min_arrival + (max_arrival - min_arrival) * i // num_batches)
        ).cast(data_type)
        batches.append(remaining.filter(col(arrival_col) <= upper_bound))
        remaining = archive.filter(col(arrival_col) > upper_bound)
    return [*batches, remaining]
