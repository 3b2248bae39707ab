"""The daily feed of tracking numbers to merchants: one workbook per day and merchant, and nothing sent twice."""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipflow.runs import kept
from shipflow.sinks.workbooks import file_part, write_workbooks

HEADERS = (("action", "action"), ("store", "店铺"), ("order_id", "订单号"), ("broker", "承运中介"), ("tracking_number", "快递单号"))
_SENT = ["broker", "tracking_number", "action"]


def send_feed(feed: DataFrame, root: str) -> DataFrame:
    """Write the news that no earlier run under ``root`` has sent; returns all that has been sent so far.

    Files are ``{root}/files/{yyyy_MM_dd}/{merchant}_{run}.xlsx``.  News count as
    sent once their files are complete, so a run that failed is made up for.
    """
    spark = feed.sparkSession
    sent = sent_news(spark, root)
    news = kept(feed if sent is None else feed.join(sent.select(*_SENT), _SENT, "left_anti").select(*feed.columns), "news")
    name = F.concat(F.date_format("sent_on", "yyyy_MM_dd/"), file_part(F.col("merchant")), F.lit(f"_{uuid.uuid4().hex[:8]}.xlsx"))
    files = write_workbooks(news.withColumn("_path", name), f"{root}/files", "_path", HEADERS, ["action", "tracking_number"])
    files.write.mode("append").parquet(f"{root}/listing")
    news.write.mode("append").parquet(f"{root}/sent")
    return sent_news(spark, root)


def sent_news(spark: SparkSession, root: str) -> DataFrame | None:
    """All news sent so far, or None before the first run."""
    try:
        return spark.read.parquet(f"{root}/sent")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
