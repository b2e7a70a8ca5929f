"""The main batch job and the jobs that store tables.

``run_job`` is the whole pipeline: check the inputs' declared schemas, enrich
station-days, compute the three KPI tables, attach the daily city KPIs to
each station-day and write every output (Parquet final dataset, catalog table
``enriched_daily``, three header CSV folders sorted by their keys), logging
the rows read and written and a ten-row preview.  Outputs are overwritten, so
a rerun on the same inputs leaves them unchanged.

The enriched station-days feed all four outputs, so they are checkpointed
once to the shared checkpoint folder: the lineage back to the raw scans is
cut, the enrichment is not recomputed per output, and a lost executor costs a
re-read of the checkpoint instead of a rerun of the joins.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import logging
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from airshed.functions.parsing import parse_list
from airshed.operators import audits as A
from airshed.operators import enrich as E
from airshed.operators import filters as FL
from airshed.operators import kpis as K
from airshed.plans import enrichment as EN
from airshed.plans import online as ON
from airshed.session import checkpoint, release, work_root
from airshed.sources import sinks, tables

log = logging.getLogger("airshed")

KPI_KEYS = {
    "daily_city": ["city", "date"],
    "aqi_categories": ["city", "aqi_bucket"],
    "alignment": ["city"],
}
PREVIEW_ROWS = 10


@dataclass
class JobResult:
    final: DataFrame
    kpis: dict[str, DataFrame]
    paths: dict[str, str]
    counts: dict[str, int] = field(default_factory=dict)


@dataclass(frozen=True)
class Options:
    """What a run takes in: an inclusive window of days and a comma-separated station list.

    A missing bound or list does not restrict.  The window holds for readings and
    weather, the list for readings; medians and KPIs see only what is selected.
    With ``fahrenheit`` off the output has no ``temp_f``.
    """

    start: dt.date | str | None = None
    end: dt.date | str | None = None
    stations: str | None = None
    fahrenheit: bool = True

    def readings(self, typed: DataFrame) -> DataFrame:
        ids = parse_list(self.stations)
        return FL.in_window(FL.for_stations(typed, ids) if ids else typed, self.start, self.end)

    def weather(self, typed: DataFrame) -> DataFrame:
        return FL.in_window(typed, self.start, self.end)

    def enriched(self, rows: DataFrame) -> DataFrame:
        return rows if self.fahrenheit else rows.drop("temp_f")


def default_output_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """The job's output folder for this data folder, below the shared work folder."""
    tag = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_root(spark)}/outputs/{tag}/{job}"


def store(spark: SparkSession, data_dir: str, rows: DataFrame, name: str) -> DataFrame:
    """Keep ``rows`` as catalog table ``name`` of this data folder, replacing the one before.

    Two folders take turns, so that what was read from the version before stays good
    until the next one.
    """
    root = f"{default_output_dir(spark, data_dir, 'tables')}/{name}"
    current = spark.table(name).inputFiles() if spark.catalog.tableExists(name) else []
    tag = "/".join(root.split("/")[-3:])
    version = "b" if any(f"{tag}/a/" in file for file in current) else "a"
    return sinks.store_table(spark, rows, name, f"{root}/{version}")


def preview(final: DataFrame, n: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``n`` rows by station_id then date, nulls first (a repeatable preview)."""
    return final.orderBy(F.col("station_id").asc_nulls_first(), F.col("date").asc_nulls_first()).limit(n)


def write_kpis(enriched: DataFrame, output_dir: str) -> tuple[dict[str, DataFrame], dict[str, str]]:
    """Write the KPI tables of stored station-days as CSV; the tables and their folders."""
    kpis = K.compute_kpis(enriched, checkpoint(K.daily_city(enriched)))
    paths = {name: f"{output_dir}/kpis/{name}" for name in KPI_KEYS}
    for name, keys in KPI_KEYS.items():
        sinks.write_csv(kpis[name], paths[name], keys)
    return kpis, paths


def write_outputs(spark: SparkSession, enriched: DataFrame, output_dir: str, table_name: str | None) -> JobResult:
    """Compute the KPIs and the final dataset from ``enriched`` and write them all."""
    enriched = checkpoint(enriched)
    kpis, paths = write_kpis(enriched, output_dir)
    final = K.attach_daily(enriched, kpis["daily_city"])

    paths["final"] = f"{output_dir}/final"
    written = Observation("final_rows_written")
    sinks.write_parquet(final.observe(written, F.count(F.lit(1)).alias("rows")), paths["final"])
    if table_name:
        sinks.register_table(spark, table_name, paths["final"])

    stored = spark.read.parquet(paths["final"])
    result = JobResult(stored, kpis, paths, {"final_written": written.get["rows"]})
    log.info({"event": "preview", "rows": [r.asDict() for r in preview(stored).collect()]})
    return result


def run_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table_name: str | None = "enriched_daily",
    options: Options = Options(),
) -> JobResult:
    """The batch job over stored weather."""
    output_dir = output_dir or default_output_dir(spark, data_dir, "batch")
    raw = {name: tables.read_table(spark, data_dir, name) for name in ("air_quality", "weather", "renewables")}
    counts = {f"{name}_read": df.count() for name, df in raw.items()}
    enriched = E.enrich(
        options.readings(tables.type_readings(raw["air_quality"])),
        options.weather(tables.type_weather(raw["weather"])),
        tables.type_renewables(raw["renewables"]),
    )
    result = write_outputs(spark, options.enriched(enriched), output_dir, table_name)
    result.counts.update(counts)
    log.info({"event": "run_succeeded", "job": "batch", "output": output_dir, **asdict(options), **result.counts})
    return result


def run_online_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    options: Options = Options(),
    max_records: int | None = None,
) -> JobResult:
    """The online-mode job: weather parsed from landed API responses, of which ``max_records`` each are taken."""
    output_dir = output_dir or default_output_dir(spark, data_dir, "online")
    raw_payloads = tables.payloads(spark, data_dir)
    raw = {name: tables.read_table(spark, data_dir, name) for name in ("air_quality", "renewables")}
    counts = {f"{name}_read": df.count() for name, df in raw.items()}
    counts["weather_payloads_read"] = raw_payloads.count()
    skipped = Observation("payload_ingest")
    parsed = options.weather(ON.PL.weather_from_payloads(raw_payloads, max_records, skipped))
    weather = checkpoint(ON.payload_weather(parsed))  # read three times, parsed once
    enriched = E.enrich(
        options.readings(tables.type_readings(raw["air_quality"])),
        weather,
        tables.type_renewables(raw["renewables"]),
        weather_order=("payload_id", "pos"),
        add_fahrenheit=True,
    )
    result = write_outputs(spark, options.enriched(enriched), output_dir, None)
    release(weather)
    result.counts.update(counts)
    result.counts.update({k: int(v or 0) for k, v in skipped.get.items()})
    log.info({"event": "run_succeeded", "job": "online", "output": output_dir, **asdict(options), **result.counts})
    return result


def final_enriched_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the batch job and return the final dataset as written."""
    return run_job(spark, data_dir).final


def online_final_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the online-mode job and return its final dataset as written."""
    return run_online_job(spark, data_dir, max_records=ON.PROVIDER_LIMIT).final


def final_dataset_with_options(
    spark: SparkSession, data_dir: str, options: Options = Options("2025-01-01", "2025-12-31")
) -> DataFrame:
    """Run the online-mode job on selected days and stations and return its final dataset as written."""
    return run_online_job(spark, data_dir, default_output_dir(spark, data_dir, "online_selected"), options).final


def final_dataset_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final dataset as a lazy plan, without writing anything."""
    enriched = E.enrich(
        tables.typed_readings(spark, data_dir),
        tables.typed_weather(spark, data_dir),
        tables.renewable_shares(spark, data_dir),
    )
    return K.attach_daily(enriched, K.daily_city(enriched))


def final_preview_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten rows of the final dataset by station_id then date, nulls first."""
    return preview(final_dataset_plan(spark, data_dir))


def kpi_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the three KPI tables as sorted header CSV folders; returns what was written."""
    enriched = checkpoint(EN.enriched_station_days(spark, data_dir))
    _, paths = write_kpis(enriched, default_output_dir(spark, data_dir, "kpi_exports"))
    rows = list(paths.items())
    listing = spark.createDataFrame(rows, "kpi string, path string")
    counts = [
        spark.read.option("header", True).csv(path).agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("kpi"), "rows")
        for name, path in rows
    ]
    written = counts[0].unionByName(counts[1]).unionByName(counts[2])
    return listing.join(written, "kpi")


def enriched_null_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remaining nulls per column of the final dataset."""
    return A.null_counts(final_dataset_plan(spark, data_dir))


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows read from each source and rows of the enriched and final datasets."""
    readings = tables.read_table(spark, data_dir, "air_quality")
    weather = tables.read_table(spark, data_dir, "weather")
    shares = tables.read_table(spark, data_dir, "renewables")
    enriched = E.enrich(tables.type_readings(readings), tables.type_weather(weather), tables.type_renewables(shares))
    final = K.attach_daily(enriched, K.daily_city(enriched))

    def count(df: DataFrame, name: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")

    parts = [count(readings, "air_quality"), count(weather, "weather"), count(shares, "renewables"),
             count(enriched, "enriched"), count(final, "final")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def weather_by_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store per-station daily weather as table weather_by_station (replacing it)."""
    rows = A.weather_by_station(tables.typed_weather(spark, data_dir))
    return store(spark, data_dir, rows, "weather_by_station")


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the stations table derived from weather (replacing it)."""
    rows = A.station_dimension(tables.typed_weather(spark, data_dir))
    return store(spark, data_dir, rows, "stations")


def quarantine_bad_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Set aside readings with unusable date or AQI text; store them with the run's counts."""
    raw = tables.read_table(spark, data_dir, "air_quality")
    flagged = A.flag_bad_readings(raw)
    bad = flagged.where(F.col("bad_date") | F.col("bad_aqi")).dropDuplicates(["reading_id"])
    out_dir = default_output_dir(spark, data_dir, "quarantine")
    sinks.write_parquet(bad, f"{out_dir}/rows")
    stored = spark.read.parquet(f"{out_dir}/rows")
    run_counts = stored.agg(
        F.count(F.lit(1)).alias("quarantined"),
        F.count(F.when(F.col("bad_date"), 1)).alias("bad_date"),
        F.count(F.when(F.col("bad_aqi"), 1)).alias("bad_aqi"),
    ).crossJoin(raw.agg(F.count(F.lit(1)).alias("rows_read")))
    sinks.write_parquet(run_counts, f"{out_dir}/counts")
    log.info({"event": "quarantine", **spark.read.parquet(f"{out_dir}/counts").first().asDict()})
    sinks.register_table(spark, "quarantined_readings", f"{out_dir}/rows")
    return stored
