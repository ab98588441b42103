"""Replay a stored ledger as a feed, to backfill or test a streaming job."""

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, hour, lit, percentile, pmod, unix_date

from weekone.functions.dates import posting_date
from weekone.sources.folders import Folder


def deliver_in_posting_order(
    ledger_df: DataFrame, inbox: str, num_deliveries: int
) -> Iterator[int]:
    """Copy a ledger into a feed's inbox in several deliveries, yielding after each.

    Deliveries cover consecutive posting time ranges. Rows without a posting time are
    hash-partitioned across them.
    """
    epoch_hour = unix_date(posting_date()) * 24 + hour("time_post")
    hourly_counts_df = ledger_df.groupBy(epoch_hour.alias("hour")).count()
    fractions = [index / num_deliveries for index in range(1, num_deliveries + 1)]
    upper_bounds = (
        hourly_counts_df.agg(percentile("hour", fractions, col("count"))).first()[0]
        or []
    )
    time_bucket = sum(
        ((epoch_hour > bound).cast("int") for bound in upper_bounds[:-1]), lit(0)
    )
    delivery_id = coalesce(
        time_bucket, pmod(F.hash(*ledger_df.columns), lit(num_deliveries))
    )
    inbox_folder = Folder(ledger_df.sparkSession, inbox)
    with inbox_folder.staging() as staging_dir:
        ledger_df.withColumn("part", delivery_id).write.parquet(
            f"{staging_dir}/rows", partitionBy="part"
        )
        partitions_folder = Folder(ledger_df.sparkSession, f"{staging_dir}/rows")
        for index in range(num_deliveries):
            if partitions_folder.has(f"part={index}"):
                inbox_folder.adopt(
                    partitions_folder / f"part={index}", f"delivery-{index}"
                )
                yield index
