"""What became of every captured record, and which lost readings can be repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamgate.functions.payload import MEASURES, sent_as
from streamgate.functions.timefmt import utc_date
from streamgate.operators import quality
from streamgate.operators.eventtime import first_by
from streamgate.operators.messages import ENVELOPE, parse_records
from streamgate.plans import core, layers
from streamgate.sources import inputs

PLAIN_NUMBER = r"^-?[0-9]+(\.[0-9]+)?$"
UNIX_SECONDS = r"^[0-9]{10}$"
DAY_FIRST = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}$"


def record_fates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per broker day that end clean, duplicate, hidden, quarantined or undetermined.

    A valid copy is hidden when the first copy of its reading was invalid.
    Records are counted per reading and day first, then per reading: a reading
    with very many copies is a few rows by then, one for each day.
    """
    valid = quality.valid_reading()
    records = parse_records(inputs.messages(spark, data_dir))
    days = records.groupBy("device_id", "ts", utc_date(F.col("timestamp")).alias("day")).agg(
        F.min(F.struct(*ENVELOPE, F.coalesce(valid, F.lit(False)).alias("valid"))).alias("first"),
        F.count_if(valid).alias("valid"),
        F.count_if(~valid).alias("quarantined"),
        F.count_if(valid.isNull()).alias("undetermined"),
    )
    undecided = days.groupBy("day").agg(F.sum("quarantined").alias("quarantined"), F.sum("undetermined").alias("undetermined"))
    copies = days.where("device_id IS NOT NULL AND ts IS NOT NULL").groupBy("device_id", "ts").agg(
        F.min("first").alias("first"), F.collect_list(F.struct("day", "valid")).alias("days")
    )
    kept = F.when(F.col("first.valid") & (F.col("d.day") == utc_date(F.col("first.timestamp"))), 1).otherwise(0)
    decided = (
        copies.select("first", F.explode("days").alias("d"))
        .groupBy(F.col("d.day").alias("day"))
        .agg(
            F.sum(kept).alias("clean"),
            F.sum(F.when(F.col("first.valid"), F.col("d.valid") - kept)).alias("duplicate"),
            F.sum(F.when(~F.col("first.valid"), F.col("d.valid"))).alias("hidden"),
        )
    )
    long = [t.unpivot("day", t.columns[1:], "fate", "records") for t in (undecided, decided)]
    return long[0].unionByName(long[1]).where("records > 0").select(F.col("day").alias("broker_date"), "fate", "records")


def _repaired_time(text: Column) -> Column:
    return F.when(text.rlike(UNIX_SECONDS), F.timestamp_seconds(text.try_cast("long"))).when(
        text.rlike(DAY_FIRST), F.try_to_timestamp(text, F.lit("dd/MM/yyyy HH:mm"))
    )


def recovered_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings that the clean table lacks, after repairing quoted numbers, Unix seconds and day-first times.

    A valid copy behind an invalid first one comes back too.  Of several copies
    the first in broker order is returned.
    """
    records = parse_records(inputs.messages(spark, data_dir), keep=("value",))
    incomplete = F.col("ts").isNull()
    for name in MEASURES:
        incomplete = incomplete | F.col(name).isNull()
    as_text = F.from_json(F.col("value").cast("string"), ", ".join(f"{name} string" for name in ("ts", *MEASURES)))
    # Only records with a gap are decoded again, as text.
    texts = records.withColumn("_text", F.when(incomplete, as_text))
    number = lambda name: F.when(F.col("_text")[name].rlike(PLAIN_NUMBER), F.col("_text")[name].try_cast("double"))
    repaired = texts.select(
        "device_id",
        F.coalesce("ts", F.when(sent_as(F.col("value").cast("string"), "ts", '"'), _repaired_time(F.col("_text.ts")))).alias("ts"),
        *[F.coalesce(name, number(name)).alias(name) for name in MEASURES],
        *ENVELOPE,
    )
    clean = core.clean_table(spark, data_dir).select(*layers.READING_KEY)
    lost = quality.keep_valid(repaired).join(clean, list(layers.READING_KEY), "left_anti")
    return first_by(lost, layers.READING_KEY, ENVELOPE).select("device_id", "ts", *MEASURES)


# Reference SQL (DuckDB, input tables registered as views under their names).

RECORD_FATES_SQL = "WITH " + layers.PARSED_READINGS_CTE + """
, judged AS (
    SELECT *, device_id IS NOT NULL AND ts IS NOT NULL AND speed BETWEEN 0 AND 220 AND engine_temp BETWEEN 40 AND 200 AS v FROM parsed
), ranked AS (
    SELECT *, row_number() OVER copies AS copy_rank, first_value(v) OVER copies AS first_v
    FROM judged WINDOW copies AS (PARTITION BY device_id, ts ORDER BY "timestamp", "partition", "offset")
)
SELECT CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS broker_date,
       CASE WHEN v IS NULL THEN 'undetermined' WHEN NOT v THEN 'quarantined' WHEN copy_rank = 1 THEN 'clean'
            WHEN first_v THEN 'duplicate' ELSE 'hidden' END AS fate,
       count(*) AS records
FROM ranked GROUP BY ALL
"""
