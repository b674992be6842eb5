"""Tables handed on to others: the checked ticket register and each company's own data.

Every run writes a complete new version into a folder of its own, which counts from the
moment its last write is committed. Readers take the newest such version, so neither
a run that broke off nor a second run shows them a row twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tarewise.operators.readings import dedup_readings
from tarewise.sources.schemas import SCHEMAS
from tarewise.streaming.batches import batch_folder, latest_folder, started_batches

REGISTER, QUARANTINE = "register", "quarantine"
EXPORTED = (
    "companies", "branches", "users", "products", "qualities", "settings",
    "vehicles", "cards", "jobs", "assignments", "weighings", "readings",
)


def _next_folder(spark: SparkSession, root: str) -> str:
    return batch_folder(root, max(started_batches(spark, root), default=-1) + 1)


# --- the ticket register -------------------------------------------------------------------


def checked_tickets(tables) -> DataFrame:
    """Every closed live ticket with its job, product and vehicle texts and the first check that it fails.

    ``reason`` is null for a good ticket. Jobs and vehicles are found by their id alone, deleted
    vehicles included.
    """
    t = tables.weighings.where("deleted = false AND weighing_status >= 2")
    t = t.join(tables.companies.select("company_id", F.lit(True).alias("_company")), "company_id", "left")
    t = t.join(tables.jobs.select("job_id", "pile", "product_id", "quality_id", F.lit(True).alias("_job")), "job_id", "left")
    t = t.join(tables.products.select("product_id", "product", F.lit(True).alias("_product")), "product_id", "left")
    t = t.join(tables.qualities.select("quality_id", "quality", F.lit(True).alias("_quality")), "quality_id", "left")
    t = t.join(tables.vehicles.select("vehicle_id", "truck_plate", "trailer_plate", F.lit(True).alias("_vehicle")), "vehicle_id", "left")
    missing = [F.when(F.col(f"_{x}").isNull(), F.lit(f"no_{x}")) for x in ("company", "job", "product", "quality", "vehicle")]
    weighed = F.coalesce((F.col("tare_weight") > 0) & (F.col("gross_weight") > 0), F.lit(False))
    net = F.coalesce(F.col("net_weight") == F.col("gross_weight") - F.col("tare_weight"), F.lit(False))
    reason = F.coalesce(*missing, F.when(~weighed, F.lit("no_weight")), F.when(~net, F.lit("net_mismatch")))
    return t.select(
        "weighing_id", "company_id", "job_id", "vehicle_id", "pile", "product", "quality", "truck_plate", "trailer_plate",
        "lot", "tare_weight", "gross_weight", "net_weight", reason.alias("reason"),
    )


def publish_register(tickets: DataFrame, root: str) -> None:
    """Write good tickets to the register and faulty ones to the quarantine, both published by one commit."""
    place = F.when(F.col("reason").isNull(), F.lit(REGISTER)).otherwise(F.lit(QUARANTINE))
    folder = _next_folder(tickets.sparkSession, root)
    tickets.withColumn("place", place).write.partitionBy("place").parquet(folder)


def read_register(spark: SparkSession, root: str, schema: StructType, place: str | None = None) -> DataFrame:
    """The newest register or quarantine under ``root``; without ``place`` both."""
    folder = latest_folder(spark, root)
    if folder is None:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(StructType([*schema.fields, StructField("place", StringType())])).parquet(folder)
    return (rows.where(F.col("place") == place) if place else rows).drop("place")


# --- each company's own data ------------------------------------------------------------------


def company_tables(tables) -> dict[str, DataFrame]:
    """Each exported table with the company (``tenant``) that a row goes to; shared rows go to each that uses them."""
    tenant = tables.companies.select(F.col("company_id").alias("tenant"))
    own = {name: getattr(tables, name) for name in EXPORTED if "company_id" in SCHEMAS[name].names}
    own["readings"] = dedup_readings(own["readings"])
    found = {name: rows.join(tenant, rows["company_id"] == tenant["tenant"]) for name, rows in own.items()}
    used = found["assignments"].select("tenant", "job_id").union(found["weighings"].select("tenant", "job_id")).distinct()
    found["jobs"] = used.join(tables.jobs, "job_id")
    for name, key in (("products", "product_id"), ("qualities", "quality_id")):
        found[name] = found["jobs"].select("tenant", key).distinct().join(getattr(tables, name), key)
    return {name: found[name].select("tenant", *SCHEMAS[name].names) for name in EXPORTED}


def export_companies(tables, root: str) -> DataFrame:
    """Write each company's tables to ``<version>/<table>/tenant=<company>`` and return how many rows went where.

    The list of exports, one row per company and table, is written last and publishes
    the version.
    """
    spark, folder = tables.spark, _next_folder(tables.spark, root)
    counts = []
    for name, rows in company_tables(tables).items():
        rows.write.partitionBy("tenant").parquet(f"{folder}/{name}")
        written = spark.read.schema(StructType([*SCHEMAS[name].fields, StructField("tenant", LongType())])).parquet(f"{folder}/{name}")
        counts.append(written.groupBy("tenant").agg(F.count("*").alias("n")).withColumn("table_name", F.lit(name)))
    every = tables.companies.select("company_id", F.explode(F.array(*map(F.lit, EXPORTED))).alias("table_name"))
    found = reduce(DataFrame.union, counts).withColumnRenamed("tenant", "company_id")
    listed = every.join(found, ["company_id", "table_name"], "left")
    listed = listed.select("company_id", "table_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("exported_rows"))
    listed.coalesce(1).write.parquet(f"{folder}/exports")
    return spark.read.schema(listed.schema).parquet(f"{folder}/exports")
