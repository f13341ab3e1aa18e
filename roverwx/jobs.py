"""Named jobs: each takes ``(spark, folder)`` and returns the job's DataFrame.

``folder`` holds the stored tables as ``<name>.parquet``.  Jobs that write
(consolidation exports, Parquet tables, merges, streaming state) write under
a fresh folder in the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from roverwx import defaults as D
from roverwx import session
from roverwx.plans import archive, cleaning, climate, deliveries as changes, dropouts, quality, reports, weather
from roverwx.plans import consolidate as cons
from roverwx.plans import optimize as opt
from roverwx.sources import archive_csv
from roverwx.sources import tables as tb
from roverwx.sources.sinks import read_consolidated_csv, write_clustered, write_csv_export
from roverwx.streaming import daily
from roverwx.streaming.ingest import FolderIngest, deliveries, run_ingest, stored_rows
from roverwx.streaming.rollup import file_stream, state_of_files

log = logging.getLogger(__name__)


def pressure_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Daily mean surface pressure per sol, implausible sols removed, with their seasons."""
    return reports.pressure_cycle(tb.derived_env(spark, folder), tb.season_calendar(spark, folder))


def pressure_distribution_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """100-bin histogram of plausible pressure readings over all rows."""
    return reports.pressure_distribution_histogram(tb.derived_env(spark, folder))


def pressure_distribution_density(spark: SparkSession, folder: str) -> DataFrame:
    """Kernel density of the same pressures, scaled to the histogram's counts."""
    return reports.pressure_distribution_density(tb.derived_env(spark, folder))


def temperature_by_season_box(spark: SparkSession, folder: str) -> DataFrame:
    """Air-temperature box statistics per season of the first two years, from per-season samples."""
    return reports.temperature_by_season_box(tb.calibrated_env(spark, folder),
                                             tb.season_calendar(spark, folder))


def temperature_by_season_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Sampled air-temperature readings beyond their season's whiskers."""
    return reports.temperature_by_season_outliers(tb.calibrated_env(spark, folder),
                                                  tb.season_calendar(spark, folder))


def sample_per_season(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 200,000 seeded random calibrated rows per season."""
    return reports.sample_per_season(tb.calibrated_env(spark, folder), tb.season_calendar(spark, folder))


def temperature_profile_density(spark: SparkSession, folder: str) -> DataFrame:
    """Air-temperature density over all readings of the second winter."""
    return reports.temperature_profile_density(tb.calibrated_env(spark, folder))


def temperature_profile_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Exact air-temperature quartiles of the second winter."""
    return reports.temperature_profile_quartiles(tb.calibrated_env(spark, folder))


def temperature_profile_quartiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based air-temperature quartiles of the second winter."""
    return reports.temperature_profile_quartiles(tb.calibrated_env(spark, folder))


def temperature_profile_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Up to 5,000 seeded second-winter readings to overlay on the density."""
    return reports.temperature_profile_sample(tb.calibrated_env(spark, folder))


def humidity_by_season_density(spark: SparkSession, folder: str) -> DataFrame:
    """Relative-humidity density per first-year season from filtered per-season samples."""
    return reports.humidity_by_season_density(tb.derived_env(spark, folder),
                                              tb.season_calendar(spark, folder))


def humidity_by_season_box(spark: SparkSession, folder: str) -> DataFrame:
    """Relative-humidity box statistics per first-year season."""
    return reports.humidity_by_season_box(tb.derived_env(spark, folder), tb.season_calendar(spark, folder))


def radiation_by_orientation_density(spark: SparkSession, folder: str) -> DataFrame:
    """Sky against horizon irradiance density over the first summer."""
    return reports.radiation_by_orientation_density(tb.calibrated_env(spark, folder))


def radiation_by_orientation_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sky against horizon irradiance quartiles over the first summer."""
    return reports.radiation_by_orientation_quartiles(tb.calibrated_env(spark, folder))


def wind_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Wind rose of the whole derived table: 16 sectors by 6 speed classes."""
    return reports.wind_distribution(tb.derived_env(spark, folder))


def wind_rose_by_season(spark: SparkSession, folder: str) -> DataFrame:
    """Wind rose per season, each normalised to 100."""
    return reports.wind_rose_by_season(tb.derived_env(spark, folder), tb.season_calendar(spark, folder))


def wind_gusts(spark: SparkSession, folder: str) -> DataFrame:
    """Each sol's strongest wind reading with its direction sector."""
    return reports.wind_gusts(tb.derived_env(spark, folder))


def sol_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Sol 75's temperature, humidity, wind and downward irradiance in clock order."""
    return reports.sol_profile(tb.derived_env(spark, folder), tb.calibrated_env(spark, folder))


def sensor_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Completeness of four variables for the twenty candidate sols."""
    return reports.sensor_coverage(tb.derived_env(spark, folder), tb.calibrated_env(spark, folder))


# ------------------------------------------------------------- stored tables

def _both(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {"derived_env": tb.derived_env(spark, folder), "calibrated_env": tb.calibrated_env(spark, folder)}


def column_extremes(spark: SparkSession, folder: str) -> DataFrame:
    """Non-null count, minimum and maximum of every numeric column of both stored tables."""
    return quality.column_extremes(_both(spark, folder))


def fused_observations(spark: SparkSession, folder: str) -> DataFrame:
    """The derived and calibrated tables merged into one observation table on (clock, sol)."""
    return quality.fused_observations(tb.derived_env(spark, folder), tb.calibrated_env(spark, folder))


def sols_in_one_table(spark: SparkSession, folder: str) -> DataFrame:
    """Sols present in only one of the two stored tables."""
    return quality.sols_in_one_table(tb.derived_env(spark, folder), tb.calibrated_env(spark, folder))


def season_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and distinct sols of each stored table per season."""
    return quality.season_row_counts(_both(spark, folder), tb.season_calendar(spark, folder))


def rds_long(spark: SparkSession, folder: str) -> DataFrame:
    """Radiation channels as one row per reading, tagged by orientation."""
    return quality.rds_long(tb.calibrated_env(spark, folder))


def sample_derived_rows(spark: SparkSession, folder: str) -> DataFrame:
    """A seeded uniform sample of 2,000,000 derived rows (all rows when fewer)."""
    return quality.sample_derived_rows(tb.derived_env(spark, folder))


def daily_means_derived(spark: SparkSession, folder: str) -> DataFrame:
    """Per sol mean and count of every derived measurement."""
    return quality.daily_means_derived(tb.derived_env(spark, folder))


def daily_means_calibrated(spark: SparkSession, folder: str) -> DataFrame:
    """Per sol mean air temperature and pooled sky and horizon irradiance."""
    return quality.daily_means_calibrated(tb.calibrated_env(spark, folder))


def coverage_all_sols(spark: SparkSession, folder: str) -> DataFrame:
    """Percent of rows carrying each derived measurement, per sol."""
    return quality.coverage_by_sol(tb.derived_env(spark, folder))


def sensor_dropouts(spark: SparkSession, folder: str) -> DataFrame:
    """Per sol and companion sensor, anchor ticks lacking the sensor's readings."""
    return quality.sensor_dropouts(tb.derived_env(spark, folder))


def duplicate_ticks(spark: SparkSession, folder: str) -> DataFrame:
    """Clock ticks repeated within a sol of the derived table, and whether copies agree."""
    return quality.duplicate_ticks(tb.derived_env(spark, folder))


def preview_derived(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 derived rows in sol and clock order."""
    return quality.preview(tb.derived_env(spark, folder))


def profile_derived(spark: SparkSession, folder: str) -> DataFrame:
    """Name, type and non-null count of every derived column."""
    return quality.profile_table(tb.derived_env(spark, folder))


def profile_calibrated(spark: SparkSession, folder: str) -> DataFrame:
    """Name, type and non-null count of every calibrated column."""
    return quality.profile_table(tb.calibrated_env(spark, folder))


def distinct_ticks_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct clock ticks per sol of each stored table."""
    return quality.distinct_ticks_approx(_both(spark, folder))


def sampling_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Gaps of more than a minute between consecutive ticks of each derived sol."""
    return quality.sampling_gaps(tb.derived_env(spark, folder))


# ------------------------------------------------------------------ climate

def season_box_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics of pressure, humidity, surface temperature and wind speed per season."""
    return climate.season_box_summary(tb.derived_env(spark, folder), tb.season_calendar(spark, folder))


def variable_histograms(spark: SparkSession, folder: str) -> DataFrame:
    """100-bin histograms of every derived measurement."""
    return climate.variable_histograms(tb.derived_env(spark, folder))


def seasonal_climate_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean, min and max of pressure, air temperature, humidity and wind speed per season."""
    return climate.seasonal_climate_summary(tb.derived_env(spark, folder), tb.calibrated_env(spark, folder),
                                            tb.season_calendar(spark, folder))


def diurnal_cycle(spark: SparkSession, folder: str) -> DataFrame:
    """Mean pressure, surface temperature and wind per season and solar hour."""
    return climate.diurnal_cycle(tb.derived_env(spark, folder), tb.season_calendar(spark, folder))


def year_over_year_seasons(spark: SparkSession, folder: str) -> DataFrame:
    """Each season's mean pressure and air temperature, year 1 against year 2."""
    return climate.year_over_year_seasons(tb.derived_env(spark, folder), tb.calibrated_env(spark, folder),
                                          tb.season_calendar(spark, folder))


def daily_temperature_range(spark: SparkSession, folder: str) -> DataFrame:
    """Per sol min, max and range of air temperature."""
    return climate.daily_temperature_range(tb.calibrated_env(spark, folder))


def daily_pressure_amplitude(spark: SparkSession, folder: str) -> DataFrame:
    """Per sol min, max and amplitude of plausible pressures."""
    return climate.daily_pressure_amplitude(tb.derived_env(spark, folder))


def daily_pressure_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per sol sketch quartiles of plausible pressures."""
    return climate.daily_pressure_quantiles(tb.derived_env(spark, folder))


def pressure_glitches(spark: SparkSession, folder: str) -> DataFrame:
    """Per sol counts of sentinel, zero and missing pressures."""
    return climate.pressure_glitches(tb.derived_env(spark, folder))


def season_temperature_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Per season sketch 1st, 50th and 99th percentiles of air temperature."""
    return climate.season_temperature_percentiles(tb.calibrated_env(spark, folder),
                                                         tb.season_calendar(spark, folder))


def radiation_energy_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Per sol mean net longwave and sky irradiance over clock-matched readings."""
    return climate.radiation_energy_balance(tb.derived_env(spark, folder), tb.calibrated_env(spark, folder))


# ------------------------------------------------------------------ archive

def discover_files(spark: SparkSession, folder: str) -> DataFrame:
    """Manifest of product CSVs with sol, level, sensor and version from the names."""
    return archive.discover_files(tb.product_files(spark, folder))


def archive_size_report(spark: SparkSession, folder: str) -> DataFrame:
    """Files and bytes per level and sensor, in bytes and GiB."""
    return archive.archive_size_report(tb.product_files(spark, folder))


def header_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, extra and reordered header columns of each product file."""
    return archive.header_conformance(tb.product_files(spark, folder))


def clock_parse_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw file counts of missing, unreadable and fractional clocks."""
    raw = {**tb.raw_products(spark, folder, "DER"), **tb.raw_products(spark, folder, "CAL")}
    return archive.clock_parse_failures(raw)


def solar_time_parse_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per anchor file counts of valid true and mean solar times."""
    return archive.solar_time_parse_summary([tb.load(spark, folder, "der_ancillary"),
                                             tb.load(spark, folder, "cal_ats")])


def file_version_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Folders with several versions of one product, and the version consolidation uses."""
    return archive.file_version_conflicts(tb.product_files(spark, folder))


def orphan_companions(spark: SparkSession, folder: str) -> DataFrame:
    """Companion files without an anchor in their folder and sol."""
    return archive.orphan_companions(tb.product_files(spark, folder))


def late_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than 30 days after the first file of their folder."""
    return archive.late_deliveries(tb.product_files(spark, folder))


def match_companions(spark: SparkSession, folder: str) -> DataFrame:
    """The companion file chosen for each anchor and sensor."""
    return cons.match_companions(tb.product_files(spark, folder))


# ----------------------------------------------------- consolidation and storage

def _require_anchors(anchors: DataFrame, level: str) -> None:
    if anchors.isEmpty():
        raise ValueError(f"no {level} anchor file found in the archive listing")


def _consolidated(listing: DataFrame, raw: dict[str, DataFrame], level: str) -> cons.Consolidation:
    result = (cons.consolidate_derived if level == "DER" else cons.consolidate_calibrated)(listing, raw)
    _require_anchors(result.anchors, level)
    return result


def _consolidate(spark: SparkSession, folder: str, level: str) -> cons.Consolidation:
    return _consolidated(tb.product_files(spark, folder), tb.raw_products(spark, folder, level), level)


def _write_consolidation(spark: SparkSession, result: cons.Consolidation, name: str) -> tuple[str, DataFrame]:
    """Stores rows and rejects in a folder of their own; returns it and the rows read back."""
    run = session.work_dir(spark, name)
    result.rows.drop("dir", "anchor_path").write.parquet(f"{run}/rows")
    result.rejects.write.parquet(f"{run}/rejects")
    return run, spark.read.parquet(f"{run}/rows")


def _materialise_consolidation(spark: SparkSession, folder: str, level: str, name: str, count: Observation | None = None):
    """Runs consolidation, stores rows and rejects, writes the CSV export; returns the run's folder, rows and columns."""
    run, rows = _write_consolidation(spark, _consolidate(spark, folder, level), name)
    columns = cons.DERIVED_COLUMNS if level == "DER" else cons.CALIBRATED_COLUMNS
    write_csv_export(rows.select(*columns), f"{run}/export_csv", count=count)
    if level == "CAL":
        counts = cons.file_counts(tb.product_files(spark, folder)).first()
        log.info("found %s anchor (ATS) files and %s radiation (RDS) files", counts[0], counts[1])
    return run, rows, columns


def consolidate_derived(spark: SparkSession, folder: str) -> DataFrame:
    """Derived anchors joined with their PS, RHS, TIRS and WS files on the clock."""
    _, rows, columns = _materialise_consolidation(spark, folder, "DER", "consolidate_derived")
    return rows.select(*columns)


def derived_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen derived files that consolidation rejects, with the reason."""
    return _consolidate(spark, folder, "DER").rejects


def consolidate_calibrated(spark: SparkSession, folder: str) -> DataFrame:
    """ATS anchors full-outer-joined with their RDS files on the clock."""
    _, rows, columns = _materialise_consolidation(spark, folder, "CAL", "consolidate_calibrated")
    return rows.select(*columns)


def calibrated_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Chosen calibrated files that consolidation rejects, with the reason."""
    return _consolidate(spark, folder, "CAL").rejects


def consolidate_archive(spark: SparkSession, root: str, level: str, every_column: bool = False) -> DataFrame:
    """Consolidation straight from a tree of product CSV files under ``root``.

    The tree is listed and read under each file's own header (see
    ``roverwx.sources.archive_csv``); ``level`` is ``DER`` or ``CAL``.  With
    ``every_column`` a calibrated table keeps all columns that any file has.
    Rows, rejected files and the CSV export are written like those of a
    consolidation from stored tables.
    """
    listing, raw = archive_csv.read_archive(spark, root, level, every_column)
    run, rows = _write_consolidation(spark, _consolidated(listing, raw, level), "consolidate_archive")
    write_csv_export(rows, f"{run}/export_csv")
    return rows


def _store_typed(spark: SparkSession, folder: str, level: str, name: str) -> tuple[str, list[str], dict[str, int]]:
    """Consolidates one level and stores it typed; returns the run's folder, the table's columns and the rows written per format."""
    counts = {"csv": Observation(), "parquet": Observation()}
    run, rows, _ = _materialise_consolidation(spark, folder, level, name, counts["csv"])
    clean = opt.clean_derived if level == "DER" else opt.clean_calibrated
    write_clustered(clean(rows), f"{run}/table", count=counts["parquet"])
    columns = opt.DERIVED_TABLE_COLUMNS if level == "DER" else opt.CALIBRATED_TABLE_COLUMNS
    return run, columns, {stored_as: count.get["n_rows"] for stored_as, count in counts.items()}


def _optimize(spark: SparkSession, folder: str, level: str, name: str) -> DataFrame:
    run, columns, _ = _store_typed(spark, folder, level, name)
    log.info("storage: %s", archive.storage_sizes(spark, {"csv": f"{run}/export_csv", "parquet": f"{run}/table"}).collect())
    return spark.read.parquet(f"{run}/table").select(*columns)


def storage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and bytes of both consolidated tables, stored as CSV and as Parquet."""
    parts = []
    for name, level in (("derived", "DER"), ("calibrated", "CAL")):
        run, _, rows = _store_typed(spark, folder, level, "storage_report")
        sizes = archive.storage_sizes(spark, {"csv": f"{run}/export_csv", "parquet": f"{run}/table"})
        n_rows = F.when(F.col("format") == "csv", F.lit(rows["csv"])).otherwise(F.lit(rows["parquet"])).cast("long")
        parts.append(sizes.select(F.lit(name).alias("table_name"), "format", n_rows.alias("n_rows"), "bytes", "gib"))
    return parts[0].union(parts[1])


def optimize_consolidated_csv(spark: SparkSession, csv_path: str, level: str, out_path: str) -> DataFrame:
    """Types a consolidated CSV (one file or an export folder) and stores it clustered by sol.

    ``level`` is ``DER`` or ``CAL``.  Number columns beyond those of the
    consolidated table are kept, narrowed by their values.  Returns the stored
    table read back.
    """
    derived = level == "DER"
    rows = read_consolidated_csv(spark, csv_path)
    more = [c for c in rows.columns if c not in (cons.DERIVED_COLUMNS if derived else cons.CALIBRATED_COLUMNS)]
    typed = (opt.clean_derived if derived else opt.clean_calibrated)(rows, keep=more)
    write_clustered(opt.narrow_numbers(typed, more), out_path)
    log.info("storage: %s", archive.storage_sizes(spark, {"csv": csv_path, "parquet": out_path}).collect())
    return spark.read.parquet(out_path).select(*(opt.DERIVED_TABLE_COLUMNS if derived else opt.CALIBRATED_TABLE_COLUMNS), *more)


def optimize_derived(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated derived rows typed and stored as Parquet clustered by sol."""
    return _optimize(spark, folder, "DER", "optimize_derived")


def optimize_calibrated(spark: SparkSession, folder: str) -> DataFrame:
    """Consolidated calibrated rows typed and stored as one-schema Parquet."""
    return _optimize(spark, folder, "CAL", "optimize_calibrated")


def _upsert(spark: SparkSession, folder: str, level: str, name: str) -> DataFrame:
    """Merges the folder's files into a managed copy of its stored table, made on the first call.

    The files behind each merged anchor are kept beside the table, so a later
    call reads only the sols for which the listing shows other files.  They
    are noted last: a merge that stops before is done again.
    """
    columns = opt.DERIVED_TABLE_COLUMNS if level == "DER" else opt.CALIBRATED_TABLE_COLUMNS
    target = tb.load(spark, folder, "derived_env" if level == "DER" else "calibrated_env")
    table = session.state_dir(spark, name, f"{folder} {archive.table_version(target)}")
    listing = tb.product_files(spark, folder)
    chosen = session.stored(changes.chosen_files(listing, level), "chosen-files")
    _require_anchors(chosen, level)
    merged = opt.merged_anchors(spark, table)
    files = session.stored(changes.files_to_merge(chosen, merged), "files-to-merge")
    if not files.isEmpty():
        delivery = listing.join(files, "path", "left_semi")
        result = _consolidated(delivery, stored_rows(tb.raw_products(spark, folder, level))(delivery), level)
        clean = opt.clean_derived if level == "DER" else opt.clean_calibrated
        new_rows = clean(result.rows, keep=["anchor_path"]).withColumnRenamed("anchor_path", opt.SOURCE).select(*columns, opt.SOURCE)
        if opt.last_version(spark, table) is None:  # the first merge starts the managed table
            opt.store_by_sol(opt.conform(target, new_rows.select(*columns).schema), table)
        opt.upsert_sols(new_rows, table)
        opt.note_merged_anchors(chosen, table)
    return opt.read_by_sol(spark, table).select(*columns)


def upsert_derived_sols(spark: SparkSession, folder: str) -> DataFrame:
    """A derived delivery merged into a copy of the stored derived table, sol by sol."""
    return _upsert(spark, folder, "DER", "upsert_derived_sols")


def upsert_calibrated_sols(spark: SparkSession, folder: str) -> DataFrame:
    """A calibrated delivery merged into a copy of the stored calibrated table, sol by sol."""
    return _upsert(spark, folder, "CAL", "upsert_calibrated_sols")


# ---------------------------------------------------------------- streaming

def _ingest(spark: SparkSession, folder: str, level: str, state: str) -> DataFrame:
    ingest = FolderIngest(spark, tb.raw_products(spark, folder, level), state, level)
    run_ingest(deliveries(tb.product_files(spark, folder), f"{state}/landing"), ingest)
    return ingest.table()


def ingest_derived_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The derived table kept current from a stream of arriving product files.

    ``state`` holds what has been processed; a later call with the same one
    only takes what is new.  The default belongs to ``folder``.
    """
    return _ingest(spark, folder, "DER", state or session.state_dir(spark, "ingest_derived_stream", folder))


def ingest_calibrated_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The calibrated table kept current from a stream of arriving product files; ``state`` as for the derived one."""
    return _ingest(spark, folder, "CAL", state or session.state_dir(spark, "ingest_calibrated_stream", folder))


def pressure_cycle_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """The daily pressure cycle kept current from a stream of derived rows; ``state`` as for the ingest."""
    state = state_of_files(tb.derived_env(spark, folder), state or session.state_dir(spark, "pressure_cycle_stream", folder))
    return daily.pressure_cycle(file_stream(spark, folder, "derived_env"), tb.season_calendar(spark, folder), state)


def coverage_stream(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Per-sol coverage kept current from a stream of derived rows; ``state`` as for the ingest."""
    state = state_of_files(tb.derived_env(spark, folder), state or session.state_dir(spark, "coverage_stream", folder))
    return daily.coverage(file_stream(spark, folder, "derived_env"), state)


# ------------------------------------------------------------- weather analyses

def diurnal_humidity(spark: SparkSession, folder: str) -> DataFrame:
    """Mean relative humidity by hour of local true solar time in each season."""
    return weather.diurnal_humidity(tb.derived_env(spark, folder), tb.season_calendar(spark, folder))


def downsampled_weather(spark: SparkSession, folder: str) -> DataFrame:
    """Both stored tables on one grid of ten-minute mean values."""
    return weather.downsampled_weather(tb.derived_env(spark, folder), tb.calibrated_env(spark, folder))


def pressure_year_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Each sol's mean pressure and its departure from the fitted yearly curve."""
    return weather.pressure_year_fit(tb.derived_env(spark, folder))


def pressure_drops(spark: SparkSession, folder: str) -> DataFrame:
    """Short drops in pressure against the minutes around them, the mark of passing dust devils."""
    return weather.pressure_drops(tb.derived_env(spark, folder))


def nearest_air_temperature(spark: SparkSession, folder: str) -> DataFrame:
    """Every derived row with the air temperature read closest to it in time."""
    return weather.nearest_air_temperature(tb.derived_env(spark, folder), tb.calibrated_env(spark, folder))


def dropout_files(spark: SparkSession, folder: str) -> DataFrame:
    """Per sol and companion sensor, whether the archive holds a usable file with readings."""
    return dropouts.dropout_files(tb.product_files(spark, folder), tb.raw_products(spark, folder, "DER"), tb.derived_env(spark, folder))


def lost_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Per companion file, the readings that fall between the anchor's ticks."""
    return dropouts.lost_readings(tb.product_files(spark, folder), tb.raw_products(spark, folder, "DER"))


def wind_energy_by_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Mean cube of wind speed by hour of local true solar time in each season."""
    return weather.wind_energy_by_hour(tb.derived_env(spark, folder), tb.season_calendar(spark, folder))


def daily_water_vapour(spark: SparkSession, folder: str) -> DataFrame:
    """Per sol the water vapour in the air and how close the ground came to frost."""
    return weather.daily_water_vapour(tb.derived_env(spark, folder))


def clean_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Both stored tables as one with a single row per tick; what was removed is written beside it, with reasons."""
    run = session.work_dir(spark, "clean_observations")
    tables = {"derived": tb.derived_env(spark, folder), "calibrated": tb.calibrated_env(spark, folder)}
    ranked = {name: session.stored(cleaning.ranked_rows(df), f"ranked-{name}") for name, df in tables.items()}
    cleaning.clean_observations(ranked["derived"], ranked["calibrated"]).write.parquet(f"{run}/table")
    for name, df in tables.items():
        cleaning.quarantined(name, df, ranked[name]).write.mode("append").parquet(f"{run}/quarantine")
    return spark.read.parquet(f"{run}/table")


# ------------------------------------------------------------- effects of deliveries

def version_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How many readings the reprocessing of each outdated product file changed, and by how much."""
    return changes.version_changes(tb.product_files(spark, folder), {level: tb.raw_products(spark, folder, level) for level in ("DER", "CAL")})


def delivery_impact(spark: SparkSession, folder: str, since: str = D.NEW_DELIVERIES_SINCE) -> DataFrame:
    """Sols of both consolidated tables that the deliveries from ``since`` on changed."""
    parts = []
    for name, level in (("derived", "DER"), ("calibrated", "CAL")):
        raw = tb.raw_products(spark, folder, level)
        consolidate, clean = (cons.consolidate_derived, opt.clean_derived) if level == "DER" else (cons.consolidate_calibrated, opt.clean_calibrated)
        typed = lambda files: clean(consolidate(files, raw).rows, keep=["dir"])
        found = changes.delivery_impact(tb.product_files(spark, folder), typed, since)
        parts.append(found.select(F.lit(name).alias("table_name"), "*"))
    return parts[0].union(parts[1])
