"""Jobs over a folder of tables, one function per published result.

Each job takes the session and the folder holding the input tables
(``dump_lines.parquet``, ``curve_lines.parquet`` ...) and returns a DataFrame.
Jobs that must store intermediate tables write them under a fresh folder in
the session's shared checkpoint folder (see ``attention_curves.session``).
"""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import KEY
from ..functions import dtw
from ..operators import attention, clustering, levels, reports, sampling, series, together, viewer, warped
from ..session import cut_lineage, work_dir
from ..sources import curves_csv, dumps, export_csv, storage
from ..sources.tables import read_table
from . import incremental
from .preparation import Preparation, resampling_set_inline

log = logging.getLogger(__name__)

LENGTH_OVER = 4500
TOTAL_OVER = 30


def _store(found: DataFrame, name: str) -> None:
    """Keep a report or quarantine beside a job's result, as a table in the shared work folder."""
    path = work_dir(found.sparkSession, name)
    found.write.parquet(path)
    log.info("stored %s", path)


def _dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_lines")


def _observations(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.accepted_observations(_dump_lines(spark, folder))


def _profile(spark: SparkSession, folder: str) -> DataFrame:
    return series.key_profile(_observations(spark, folder))


def resampling_set(spark: SparkSession, folder: str) -> DataFrame:
    return resampling_set_inline(_dump_lines(spark, folder), length_over=LENGTH_OVER,
                                 total_over=TOTAL_OVER)


# -- scans and line filters ------------------------------------------------

def drop_nulls(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.drop_nulls(_dump_lines(spark, folder))


def split_fields(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.split_lines(_dump_lines(spark, folder))


def filter_field_count(spark: SparkSession, folder: str, n: int = 4) -> DataFrame:
    return dumps.filter_field_count(_dump_lines(spark, folder), n)


def scan_dump_files(spark: SparkSession, folder: str,
                    glob: str = "2014/*/pagecounts-*") -> DataFrame:
    return dumps.scan_dump_files(_dump_lines(spark, folder), glob)


def scan_months(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.scan_months(_dump_lines(spark, folder))


def scan_or_empty(spark: SparkSession, folder: str, year: int = 2014) -> DataFrame:
    return dumps.scan_or_empty(_dump_lines(spark, folder), year)


def parse_observations(spark: SparkSession, folder: str) -> DataFrame:
    return _observations(spark, folder)


def reject_report(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.reject_report(_dump_lines(spark, folder))


# -- series and filters ----------------------------------------------------

def month_series(spark: SparkSession, folder: str, months: list[int] | None = None) -> DataFrame:
    obs = _observations(spark, folder)
    if months is not None:
        obs = obs.where(F.col("month").isin(months))
    return series.month_series(obs)


def union_months(spark: SparkSession, folder: str) -> DataFrame:
    """The twelve stored month series, each read from its own partition, stacked."""
    prep = Preparation(work_dir(spark, "months"))
    prep.build_months(_dump_lines(spark, folder))
    path = prep.path("month_series")
    return series.union_months(
        [storage.read_month_series(spark, path, [m]) for m in range(1, 13)])


def year_series(spark: SparkSession, folder: str) -> DataFrame:
    return series.year_series(series.month_series(_observations(spark, folder)))


def month_totals(spark: SparkSession, folder: str) -> DataFrame:
    return series.month_totals(_observations(spark, folder))


def monthly_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly curves, written in at most 200 files and read back."""
    curves = series.monthly_curves(series.month_totals(_observations(spark, folder)))
    path = work_dir(spark, "monthly_curves")
    storage.write_stage(curves, path, max_files=200)
    return spark.read.parquet(path)


def filter_dense(spark: SparkSession, folder: str, length_over: int = LENGTH_OVER) -> DataFrame:
    """Year series of densely observed pages; only theirs are put together."""
    obs = _observations(spark, folder)
    dense = obs.groupBy(*KEY).count().where(F.col("count") > length_over)
    return series.year_series(series.month_series(obs.join(dense, KEY, "left_semi")))


def exclude_projects(spark: SparkSession, folder: str, marker: str = ".mw") -> DataFrame:
    obs = _observations(spark, folder).where(~F.col("project").contains(marker))
    return series.year_series(series.month_series(obs))


def _curves(spark: SparkSession, folder: str) -> DataFrame:
    return series.monthly_curves(series.month_totals(_observations(spark, folder)))


def filter_total(spark: SparkSession, folder: str, total_over: int = TOTAL_OVER) -> DataFrame:
    return series.filter_total(_curves(spark, folder), total_over)


def filter_complete(spark: SparkSession, folder: str, periods: int = 12) -> DataFrame:
    return series.filter_complete(_curves(spark, folder), periods)


def build_working_set(spark: SparkSession, folder: str) -> DataFrame:
    """Month series, year series and working set as stored stages; the working set read back."""
    prep = Preparation(work_dir(spark, "working_set"), length_over=LENGTH_OVER,
                       total_over=TOTAL_OVER)
    prep.run(_dump_lines(spark, folder), stop_after="working_set")
    return prep.stage(spark, "working_set").select(*KEY, "counts")


def prepare_resampling_set(spark: SparkSession, folder: str) -> DataFrame:
    """The staged preparation, every stage stored; the resampling set read back."""
    prep = Preparation(work_dir(spark, "preparation"), length_over=LENGTH_OVER,
                       total_over=TOTAL_OVER)
    return prep.run(_dump_lines(spark, folder))


def join_resolutions(spark: SparkSession, folder: str) -> DataFrame:
    return resampling_set(spark, folder)


def sustained_pages(spark: SparkSession, folder: str) -> DataFrame:
    return series.sustained_pages(_profile(spark, folder), LENGTH_OVER, TOTAL_OVER)


def curve_features(spark: SparkSession, folder: str) -> DataFrame:
    rs = sustained_pages(spark, folder)
    return rs.select(*KEY, F.col("curve").cast("array<double>").alias("features"))


def sample_curves(spark: SparkSession, folder: str, fraction: float = 0.1,
                  seed: int = 917) -> DataFrame:
    return sampling.sample_curves(sustained_pages(spark, folder), fraction, seed)


def check_resolutions(spark: SparkSession, folder: str) -> DataFrame:
    return reports.assert_resolutions_agree(resampling_set(spark, folder), LENGTH_OVER)


# -- reports ---------------------------------------------------------------

def coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    lines = _dump_lines(spark, folder)
    files = dumps.select_year_dumps(lines).select("file_name", "month").distinct()
    return reports.coverage_by_month(files, dumps.accepted_observations(lines))


def project_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.project_month_totals(_observations(spark, folder))


def top_pages_by_month(spark: SparkSession, folder: str, n: int = 10) -> DataFrame:
    return reports.top_pages_by_month(series.month_totals(_observations(spark, folder)), n)


def peak_month(spark: SparkSession, folder: str) -> DataFrame:
    return reports.peak_month(_profile(spark, folder))


def missing_hours(spark: SparkSession, folder: str) -> DataFrame:
    return reports.missing_hours(_dump_lines(spark, folder))


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    return reports.redelivered_files(_dump_lines(spark, folder))


def late_files(spark: SparkSession, folder: str, lag_hours: float = 24.0) -> DataFrame:
    return reports.late_files(_dump_lines(spark, folder), lag_hours=lag_hours)


def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.hourly_profile(_observations(spark, folder))


def weekday_profile(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekday_profile(_observations(spark, folder))


def month_over_month_change(spark: SparkSession, folder: str) -> DataFrame:
    return reports.month_over_month_change(series.month_totals(_observations(spark, folder)))


def page_share_in_project(spark: SparkSession, folder: str) -> DataFrame:
    return reports.page_share_in_project(reports.page_totals(_observations(spark, folder)))


def pareto_pages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.pareto_pages(reports.page_totals(_observations(spark, folder)))


def approx_distinct_pages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_distinct_pages(_observations(spark, folder))


def approx_total_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return reports.approx_total_quantiles(reports.page_totals(_observations(spark, folder)))


def heavy_hitter_pages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.heavy_hitter_pages(reports.page_totals(_observations(spark, folder)))


def case_variant_pages(spark: SparkSession, folder: str) -> DataFrame:
    return reports.case_variant_pages(_observations(spark, folder))


def dump_file_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return reports.dump_file_inventory(_dump_lines(spark, folder))


def data_kept_share(spark: SparkSession, folder: str) -> DataFrame:
    return reports.data_kept_share(_profile(spark, folder), LENGTH_OVER)


def stage_counts(spark: SparkSession, folder: str) -> DataFrame:
    return reports.stage_counts(_profile(spark, folder), LENGTH_OVER, TOTAL_OVER)


def _dense_observations(spark: SparkSession, folder: str) -> DataFrame:
    return dumps.accepted_observations(read_table(spark, folder, "dense_lines"))


def _dense_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages with sustained attention among the densely observed ones."""
    return series.sustained_pages(series.key_profile(_dense_observations(spark, folder)), LENGTH_OVER, TOTAL_OVER)


def seasonal_pages(spark: SparkSession, folder: str) -> DataFrame:
    return attention.seasonal_pages(_dense_pages(spark, folder))


def attention_bursts(spark: SparkSession, folder: str, factor: float = 3) -> DataFrame:
    return attention.attention_bursts(_dense_observations(spark, folder), factor, LENGTH_OVER, TOTAL_OVER)


def _dense_days(spark: SparkSession, folder: str) -> DataFrame:
    return attention.page_days(_dense_observations(spark, folder), LENGTH_OVER, TOTAL_OVER)


def attention_change_points(spark: SparkSession, folder: str, least_days: int = 28) -> DataFrame:
    """Days on which a page's daily hits changed their level for weeks or for good."""
    return levels.change_points(_dense_days(spark, folder), least_days)


def forecast_attention(spark: SparkSession, folder: str, first_day: date = date(2014, 12, 1)) -> DataFrame:
    """Daily hits expected of every sustained page from a day on, beside the actual ones."""
    return levels.forecast(_dense_days(spark, folder), first_day)


def pages_moving_together(spark: SparkSession, folder: str, min_correlation: float = 0.5) -> DataFrame:
    """Pairs of sustained pages whose daily hits rise and fall together, a sign of a common topic or event."""
    return together.moving_together(_dense_days(spark, folder), min_correlation)


def regular_hourly_series(spark: SparkSession, folder: str) -> DataFrame:
    """Hits of every sustained page for each hour of the year, on one time axis."""
    return levels.hourly_series(read_table(spark, folder, "dense_lines"), LENGTH_OVER, TOTAL_OVER)


def merge_title_spellings(spark: SparkSession, folder: str) -> DataFrame:
    return attention.merge_title_spellings(_dense_observations(spark, folder))


# -- export and viewer -------------------------------------------------------

def _labelled(spark: SparkSession, folder: str) -> DataFrame:
    return export_csv.parse_labelled(read_table(spark, folder, "export_lines"))


def _requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "lookup_requests")


def read_labelled_csv(spark: SparkSession, folder: str) -> DataFrame:
    return _labelled(spark, folder)


def write_labelled_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Valid export rows written as CSV with a header and read back by it."""
    rows = _labelled(spark, folder).where(~F.col("corrupt"))
    path = work_dir(spark, "labelled_csv")
    export_csv.write_labelled_csv(rows, path)
    return export_csv.read_labelled_csv(spark, path)


def format_labelled(spark: SparkSession, folder: str) -> DataFrame:
    return export_csv.format_labelled(_labelled(spark, folder).where(~F.col("corrupt")))


def curve_points(spark: SparkSession, folder: str) -> DataFrame:
    return viewer.curve_points(_labelled(spark, folder))


def smooth_curves(spark: SparkSession, folder: str) -> DataFrame:
    return viewer.smooth_curves(viewer.curve_points(_labelled(spark, folder)))


def lookup_curves(spark: SparkSession, folder: str) -> DataFrame:
    return viewer.lookup_curves(_labelled(spark, folder), _requests(spark, folder))


def lookup_misses(spark: SparkSession, folder: str) -> DataFrame:
    return viewer.lookup_misses(_labelled(spark, folder), _requests(spark, folder))


def top_requested_pages(spark: SparkSession, folder: str, n: int = 20) -> DataFrame:
    return viewer.top_requested_pages(_labelled(spark, folder), _requests(spark, folder), n)


def cluster_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return viewer.cluster_sizes(_labelled(spark, folder))


def export_cluster_means(spark: SparkSession, folder: str) -> DataFrame:
    return viewer.export_cluster_means(_labelled(spark, folder))


def update_centroids(spark: SparkSession, folder: str) -> DataFrame:
    return viewer.update_centroids(_labelled(spark, folder))


def trending_requests(spark: SparkSession, folder: str) -> DataFrame:
    return viewer.trending_requests(_requests(spark, folder))


# -- distances and clustering -----------------------------------------------

def _members(spark: SparkSession, folder: str) -> DataFrame:
    return curves_csv.members(read_table(spark, folder, "curve_lines"))


def _model(spark: SparkSession, folder: str) -> list[list[float]]:
    return clustering.read_centroids(read_table(spark, folder, "model_centroids"))


def read_curves_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Accepted curve lines; the rejected ones are stored beside them with a reason."""
    lines = read_table(spark, folder, "curve_lines")
    _store(curves_csv.rejected(lines), "rejected_curves")
    return curves_csv.read_curves(lines)


def rejected_curve_lines(spark: SparkSession, folder: str) -> DataFrame:
    return curves_csv.rejected(read_table(spark, folder, "curve_lines"))


def seed_centroids(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    return clustering.seed_centroids(_members(spark, folder), k)


def dtw_distance(spark: SparkSession, folder: str) -> DataFrame:
    pairs = read_table(spark, folder, "series_pairs")
    return pairs.select("pair_id", dtw.distance(F.col("left_series"), F.col("right_series"))
                        .alias("distance"))


def fast_dtw_distance(spark: SparkSession, folder: str, radius: int = 1) -> DataFrame:
    pairs = read_table(spark, folder, "series_pairs")
    return pairs.select(
        "pair_id",
        dtw.distance(F.col("left_series"), F.col("right_series"), "fast_dtw", radius)
        .alias("distance"))


def fast_dtw_error(spark: SparkSession, folder: str, radius: int = 1) -> DataFrame:
    """How far the fast distance lies above the exact one."""
    x, y = F.col("left_series"), F.col("right_series")
    error = F.col("fast_distance") - F.col("exact_distance")
    return (read_table(spark, folder, "series_pairs")
            .select("pair_id", dtw.distance(x, y).alias("exact_distance"),
                    dtw.distance(x, y, "fast_dtw", radius).alias("fast_distance"))
            .withColumns({"error": error, "relative_error": F.when(F.col("exact_distance") != 0, error / F.col("exact_distance"))}))


def dtw_assign(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.assign(_members(spark, folder), _model(spark, folder), "dtw")


def assignment_cost(spark: SparkSession, folder: str) -> DataFrame:
    model = read_table(spark, folder, "model_centroids").select("cluster_id")
    per = clustering.assign(_members(spark, folder), _model(spark, folder), "dtw") \
        .groupBy("cluster_id").agg(F.count(F.lit(1)).alias("members"),
                                   F.sum("distance").alias("cost"))
    return model.join(per, "cluster_id", "left").select(
        "cluster_id", F.coalesce("members", F.lit(0)).cast("bigint").alias("members"),
        F.coalesce("cost", F.lit(0.0)).alias("cost"))


def metric_agreement(spark: SparkSession, folder: str) -> DataFrame:
    model = _model(spark, folder)
    labelled = _members(spark, folder).select(
        dtw.nearest_euclidean(F.col("curve"), model)["cluster_id"].alias("euclid_cluster"),
        dtw.nearest_centroid(F.col("curve"), model)["cluster_id"].alias("dtw_cluster"))
    return labelled.groupBy("euclid_cluster", "dtw_cluster").agg(
        F.count(F.lit(1)).alias("members"))


def centroids_converged(spark: SparkSession, folder: str) -> DataFrame:
    start = _model(spark, folder)
    run = clustering.kmeans(_members(spark, folder), start, max_rounds=1, metric="dtw")
    changed = sum(1 for a, b in zip(start, run.centroids) if a != b)
    return spark.createDataFrame([(changed, changed == 0)], "changed int, converged boolean")


def dtw_kmeans_from_model(spark: SparkSession, folder: str, rounds: int = 2) -> DataFrame:
    run = clustering.kmeans(_members(spark, folder), _model(spark, folder), rounds, "dtw")
    return run.frame(spark)


def euclidean_kmeans_lloyd(spark: SparkSession, folder: str, max_rounds: int = 100) -> DataFrame:
    run = clustering.kmeans(_members(spark, folder), _model(spark, folder), max_rounds,
                            "euclidean")
    return _run_report(spark, run)


def _run_report(spark: SparkSession, run: clustering.KMeansRun) -> DataFrame:
    return spark.createDataFrame(
        [(k, c, run.rounds, run.converged) for k, c in enumerate(run.centroids)],
        "cluster_id int, centroid array<double>, rounds int, converged boolean")


def _seeded_kmeans(members: DataFrame, k: int, max_rounds: int, metric="dtw",
                   **options) -> clustering.KMeansRun:
    """k-means from the first ``k`` members by key; the rounds are stored as a table."""
    members = cut_lineage(members)
    seeds = clustering.read_centroids(clustering.seed_centroids(members, k))
    run = clustering.kmeans(members, seeds, max_rounds, metric, **options)
    _store(run.rounds_frame(members.sparkSession), "kmeans_rounds")
    return run


def dtw_cluster_curves(spark: SparkSession, folder: str, k: int = 3,
                       max_rounds: int = 100) -> DataFrame:
    """Final centroids; the rounds and the lines that are no members are stored beside them."""
    _store(curves_csv.rejected(read_table(spark, folder, "curve_lines"), 12), "rejected_curves")
    return _run_report(spark, _seeded_kmeans(_members(spark, folder), k, max_rounds))


def dtw_cluster_rounds(spark: SparkSession, folder: str, k: int = 3,
                       max_rounds: int = 100) -> DataFrame:
    """Centroids, sizes, moves and cost of every round of the DTW clustering."""
    run = _seeded_kmeans(_members(spark, folder), k, max_rounds, count_moves=True)
    return run.rounds_frame(spark)


def warped_median_centroids(spark: SparkSession, folder: str, k: int = 3, max_updates: int = 100) -> DataFrame:
    """DTW clustering with centroids along the warp paths; the summed distance of every round is stored beside it."""
    members = cut_lineage(_members(spark, folder))
    run = warped.warped_kmeans(members, clustering.read_centroids(clustering.seed_centroids(members, k)), max_updates)
    _store(run.costs_frame(spark), "warped_rounds")
    return run.frame(spark)


def fast_dtw_kmeans(spark: SparkSession, folder: str, k: int = 3, max_rounds: int = 100,
                    radius: int = 1) -> DataFrame:
    return _run_report(spark, _seeded_kmeans(_members(spark, folder), k, max_rounds, "fast_dtw", radius=radius))


def cluster_by_own_distance(spark: SparkSession, folder: str, distance=dtw.dtw_kernels.shape_block,
                            k: int = 3, max_rounds: int = 100) -> DataFrame:
    """Cluster curves under any distance, such as one between shapes; see ``dtw.distance``.

    Only curves with a sum above zero have a shape.
    """
    volume = F.aggregate("curve", F.lit(0.0), lambda a, b: a + b)
    run = _seeded_kmeans(_members(spark, folder).where(volume > 0), k, max_rounds, distance)
    return run.frame(spark).withColumns({"rounds": F.lit(run.rounds), "converged": F.lit(run.converged)})


def _with_features(curves: DataFrame) -> DataFrame:
    """Pages with their monthly totals as ``totals`` and as numbers to cluster, computed once."""
    return cut_lineage(curves.select(*KEY, F.col("curve").alias("totals"),
                                     F.col("curve").cast("array<double>").alias("curve")))


def cluster_pages_by_dtw(spark: SparkSession, folder: str, k: int = 3, max_rounds: int = 100) -> DataFrame:
    """From dump lines to pages labelled by DTW clustering.

    The centroids of each round, the last being the final ones, and a summary with
    the rounds run and whether they converged are stored beside the result.
    """
    pages = _with_features(_dense_pages(spark, folder))
    run = _seeded_kmeans(pages, k, max_rounds)
    _store(_run_report(spark, run), "final_centroids")
    return clustering.assign(pages, run.centroids).select(*KEY, F.col("totals").alias("curve"), "cluster_id", "distance")


def cluster_profile_by_project(spark: SparkSession, folder: str, k: int = 4, max_iter: int = 200) -> DataFrame:
    """Whether Euclidean clusters follow projects: each project's pages by cluster."""
    pages = _with_features(_dense_pages(spark, folder))
    centres = clustering.fit_euclidean(pages, k, max_iter)
    return attention.cluster_profile(clustering.assign(pages, centres, "euclidean"), centres, k)


def kmeans_fit(spark: SparkSession, folder: str, k: int = 4, max_iter: int = 200) -> DataFrame:
    curves = _with_features(sustained_pages(spark, folder))
    centres = clustering.fit_euclidean(curves, k, max_iter)
    sizes = clustering.centre_sizes(clustering.assign(curves, centres, "euclidean"), centres)
    return clustering.centroid_frame(spark, centres, sizes).withColumnRenamed("centroid", "center")


def kmeans_predict(spark: SparkSession, folder: str) -> DataFrame:
    curves = sustained_pages(spark, folder).withColumn("curve", F.col("curve").cast("array<double>"))
    return clustering.assign(curves, _model(spark, folder), "euclidean").select(
        *KEY, "cluster_id", "distance")


def kmeans_cost_by_k(spark: SparkSession, folder: str) -> DataFrame:
    return clustering.cost_by_k(sustained_pages(spark, folder))


def cluster_and_export(spark: SparkSession, folder: str, k: int = 4, max_iter: int = 200,
                       fraction: float = 0.1, seed: int = 917) -> DataFrame:
    """Fit on every resampling curve, label a keyed 10% sample and export it as CSV."""
    curves = _with_features(sustained_pages(spark, folder))
    centres = clustering.fit_euclidean(curves, k, max_iter)
    _store(clustering.centroid_frame(spark, centres), "fitted_centres")
    sample = curves.where(sampling.key_hash_keep(F.col("project"), F.col("page"), fraction, seed))
    flat = clustering.assign(sample, centres, "euclidean").select(
        "cluster_id", F.col("project").alias("project_name"), F.col("page").alias("page_name"),
        *[F.col("totals")[i].alias(f"v{i + 1}") for i in range(12)])
    path = work_dir(spark, "export")
    export_csv.write_labelled_csv(flat, path)
    return export_csv.read_labelled_csv(spark, path)


# -- stored tables -------------------------------------------------------------

def ingest_months(spark: SparkSession, folder: str) -> DataFrame:
    """Month series and quarantined rejects stored per month; the month series read back."""
    prep = Preparation(work_dir(spark, "ingest"))
    prep.build_months(_dump_lines(spark, folder))
    return prep.month_series(spark)


def write_read_series(spark: SparkSession, folder: str,
                      months: tuple[int, ...] = (4, 5, 6)) -> DataFrame:
    """Store the month series partitioned by month, then reload only ``months``."""
    path = work_dir(spark, "month_series")
    storage.write_series_partitioned(series.month_series(_observations(spark, folder)), path)
    return storage.read_month_series(spark, path, list(months))


def compact_series(spark: SparkSession, folder: str, files: int = 200) -> DataFrame:
    """Year series written in at most ``files`` files and read back."""
    path = work_dir(spark, "year_series")
    written = storage.compact(year_series(spark, folder), path, files)
    if written > files:
        raise RuntimeError(f"{written} files written, more than {files}")
    return spark.read.parquet(path)


def replace_month(spark: SparkSession, folder: str, month: int = 3) -> DataFrame:
    """Store all month series, then re-ingest one month in place; the table read back."""
    prep = Preparation(work_dir(spark, "replace"))
    lines = _dump_lines(spark, folder)
    prep.build_months(lines)
    fresh = series.month_series(dumps.accepted_observations(lines).where(F.col("month") == month))
    storage.replace_month(fresh, prep.path("month_series"), month)
    return prep.month_series(spark)


def upsert_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the deliveries month by month into a stored totals table, replaying one."""
    table = incremental.MonthTotalsTable(spark, work_dir(spark, "month_totals"))
    lines = _dump_lines(spark, folder)
    incremental.backfill(table, lines)
    periods = incremental.delivery_batches(lines)
    if periods:
        replayed = lines.where(F.date_trunc("month", "arrived_at") == F.lit(periods[0]))
        if table.merge(replayed):
            raise RuntimeError("re-merging a delivered batch changed the table")
    return table.read()


def resume_preparation(spark: SparkSession, folder: str, root: str) -> DataFrame:
    """Finish the preparation stored under ``root``, reusing every complete stage.

    Complete stages and months are kept, partial writes (staging folders) are
    ignored and redone, and a second run after success must write nothing.
    """
    lines = _dump_lines(spark, folder)
    prep = Preparation(root, length_over=LENGTH_OVER, total_over=TOTAL_OVER)
    result = prep.run(lines)
    log.info("resumed preparation wrote %s", prep.written)
    again = Preparation(root, length_over=LENGTH_OVER, total_over=TOTAL_OVER)
    again.run(lines)
    if again.written:
        raise RuntimeError(f"a finished preparation was rewritten: {again.written}")
    return result


def similar_pages(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    return viewer.similar_pages(_labelled(spark, folder), _requests(spark, folder), k)
