"""Runnable jobs: each query as a function of (spark, data_dir).

`data_dir` is a folder holding the delivered tables as `<table>.parquet`
(see `regiostat.sources.catalog`).  Batch jobs return lazy DataFrames; the
streaming wrappers and `publish_reports` first run their job (in a fresh
folder under the session's `spark.checkpoint.dir`) and return the table it
wrote.

The loads and the five reports first record the lines that are too short for
them, each with its file and line number: the newest version of
`loads.quarantine_folder(spark, table)` holds those of a line table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from regiostat.plans import (audits, combined, election, estimates, feed, labour, loads, offences,
                             publish, reports)
from regiostat.sources import parsed
from regiostat.sources.catalog import LINE_TABLES, lines, reports_feed, table_path
from regiostat.sources.storage import publish as publish_table
from regiostat.sources.storage import work_folder
from regiostat.streaming import feed as feed_jobs


def vote_share_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean percent-of-expressed per candidate and department name."""
    return reports.vote_share_by_department(loads.recorded_lines(spark, data_dir, "vote_lines"))


def annual_unemployment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per line, the raw 2021 quarters and their mean rounded to 2 decimals."""
    return reports.annual_unemployment(loads.recorded_lines(spark, data_dir, "jobless_lines"))


def top_offence_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The k (commune, year) groups with the most positive counts in `year`."""
    return reports.top_offence_communes(loads.recorded_lines(spark, data_dir, "offence_lines"))


def wages_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rounded wages joined to department names on the raw code (`7` is not `07`)."""
    return reports.wages_by_department(loads.recorded_lines(spark, data_dir, "wage_lines"),
                                       loads.recorded_lines(spark, data_dir, "dept_lines"))


def election_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Six candidates' mean shares beside 2021 unemployment and 2018 wages."""
    return reports.election_factors(loads.recorded_lines(spark, data_dir, "vote_lines"),
                                    loads.recorded_lines(spark, data_dir, "jobless_lines"),
                                    loads.recorded_lines(spark, data_dir, "wage_lines"))


def load_station_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed station table: one row per distinct full-width station line."""
    return parsed.load_station_results(loads.recorded_lines(spark, data_dir, "vote_lines"))


def load_offence_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed offence counts per commune, year, class, month and service."""
    return parsed.load_offence_counts(loads.recorded_lines(spark, data_dir, "offence_lines"))


def load_jobless_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per data line and quarter, 1982 Q1 to 2021 Q4 (160 per line)."""
    return parsed.load_jobless_quarters(loads.recorded_lines(spark, data_dir, "jobless_lines"))


def load_hourly_wages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed wage table with a lookup-compatible `dept_code`."""
    return parsed.load_hourly_wages(loads.recorded_lines(spark, data_dir, "wage_lines"))


def load_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department lookup with `names`, the distinct names carried by the code."""
    return parsed.load_departments(loads.recorded_lines(spark, data_dir, "dept_lines"))


def official_share_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vote-weighted share of each candidate per department code."""
    return election.official_share_by_department(lines(spark, data_dir, "vote_lines"))


def national_vote_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """National totals, weighted shares and ranking of the 12 candidates."""
    return election.national_vote_share(lines(spark, data_dir, "vote_lines"))


def turnout_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered voters, turnout, blank and invalid ballots per department."""
    return election.turnout_by_department(lines(spark, data_dir, "vote_lines"))


def turnout_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registered voters, voters and turnout per five-character commune code."""
    return election.turnout_by_commune(lines(spark, data_dir, "vote_lines"))


def station_winner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leading candidate of every station with one row, and its margin."""
    return election.station_winner(lines(spark, data_dir, "vote_lines"))


def department_top_two(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two leading candidates of each department by votes, and the gap."""
    return election.department_top_two(lines(spark, data_dir, "vote_lines"))


def candidate_rank_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank of each candidate in each department, and the part of its national vote."""
    return election.candidate_rank_by_department(lines(spark, data_dir, "vote_lines"))


def station_votes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per station row and candidate: surname, votes and percent of expressed."""
    return election.station_votes_long(lines(spark, data_dir, "vote_lines"))


def commune_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted share and rank of each candidate per five-character commune."""
    return election.commune_results(lines(spark, data_dir, "vote_lines"))


def results_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per commune, constituency, department and nation, in one pass."""
    return election.results_rollup(lines(spark, data_dir, "vote_lines"))


def station_count_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station lines whose counts contradict each other, with the failed rules."""
    return election.station_count_consistency(lines(spark, data_dir, "vote_lines"))


def share_recompute_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published percentages that disagree with 100 * votes / expressed."""
    return election.share_recompute_mismatch(lines(spark, data_dir, "vote_lines"))


def duplicate_station_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations that appear on more than one full-width line."""
    return election.duplicate_station_lines(lines(spark, data_dir, "vote_lines"))


def station_share_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station shares at least `threshold` standard deviations from the department mean."""
    return election.station_share_outliers(lines(spark, data_dir, "vote_lines"))


def unweighted_share_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted station-mean share minus vote-weighted share, per department."""
    return election.unweighted_share_bias(lines(spark, data_dir, "vote_lines"))


def department_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Department codes written with several names across results and lookup."""
    return election.department_name_variants(lines(spark, data_dir, "vote_lines"),
                                             lines(spark, data_dir, "dept_lines"))


def offences_by_department_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offences, lines and distinct communes per department and year."""
    return offences.offences_by_department_year(lines(spark, data_dir, "offence_lines"))


def offence_rate_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offences per thousand inhabitants per commune in year 21."""
    return offences.offence_rate_by_commune(lines(spark, data_dir, "offence_lines"))


def offences_by_class_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """National offences per class and year, with the class's share of the year."""
    return offences.offences_by_class_year(lines(spark, data_dir, "offence_lines"))


def offence_change_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in offences per commune from year 20 to year 21."""
    return offences.offence_change_by_commune(lines(spark, data_dir, "offence_lines"))


def top_communes_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten communes with most offences in year 21, for each class."""
    return offences.top_communes_per_class(lines(spark, data_dir, "offence_lines"))


def monthly_offence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offences per class and calendar month, as a share of the class total."""
    return offences.monthly_offence_profile(lines(spark, data_dir, "offence_lines"))


def burglary_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Home burglaries per thousand dwellings per department in year 21."""
    return offences.burglary_rate_by_department(lines(spark, data_dir, "offence_lines"))


def offences_by_service_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offences per year by kind of reporting service (first two characters)."""
    return offences.offences_by_service_type(lines(spark, data_dir, "offence_lines"))


def offence_unpublished_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of lines withheld from publication per department and year."""
    return offences.offence_unpublished_share(lines(spark, data_dir, "offence_lines"))


def offence_suspect_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-width offence lines with doubtful values, and the reasons in order."""
    return offences.offence_suspect_lines(lines(spark, data_dir, "offence_lines"))


def offence_trend_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares yearly trend of offences per commune, 2016-2022, and a 2023 value."""
    return offences.offence_trend_by_commune(lines(spark, data_dir, "offence_lines"))


def heavy_offence_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communes holding at least `min_share` percent of all positive counts."""
    return offences.heavy_offence_communes(lines(spark, data_dir, "offence_lines"))


def approx_communes_with_offences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct communes with positive offences per department and year."""
    return offences.approx_communes_with_offences(lines(spark, data_dir, "offence_lines"))


def unemployment_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Annual rate (mean of four quarters) per area and year, 1982-2021."""
    return labour.unemployment_by_year(lines(spark, data_dir, "jobless_lines"))


def unemployment_change_2020_2021(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change in annual unemployment from 2020 to 2021, ranked from the largest rise."""
    return labour.unemployment_change_2020_2021(lines(spark, data_dir, "jobless_lines"))


def unemployment_peak_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest and lowest quarterly rate of each area, and the earliest quarter of each."""
    return labour.unemployment_peak_quarter(lines(spark, data_dir, "jobless_lines"))


def unemployment_forecast_2022(spark: SparkSession, data_dir: str) -> DataFrame:
    """Straight-line projection of 2022 quarters from 2020 Q1 - 2021 Q4."""
    return labour.unemployment_forecast_2022(lines(spark, data_dir, "jobless_lines"))


def unemployment_rank_2021(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lookup departments ranked by their 2021 annual unemployment rate."""
    return labour.unemployment_rank_2021(lines(spark, data_dir, "jobless_lines"), lines(spark, data_dir, "dept_lines"))


def national_unemployment_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median and range of departmental rates for every quarter."""
    return labour.national_unemployment_median(lines(spark, data_dir, "jobless_lines"), lines(spark, data_dir, "dept_lines"))


def wage_gaps_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Manager/manual and oldest/youngest ratios and the gender gap per wage row."""
    return labour.wage_gaps_by_department(lines(spark, data_dir, "wage_lines"))


def wage_rank_by_occupation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments ranked by hourly wage within each occupation group."""
    return labour.wage_rank_by_occupation(lines(spark, data_dir, "wage_lines"))


def department_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per lookup department: turnout, leader, unemployment, wage, offence rate."""
    return combined.department_profile(*(lines(spark, data_dir, t) for t in (
        "vote_lines", "jobless_lines", "wage_lines", "offence_lines", "dept_lines")))


def share_by_unemployment_quartile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted vote share per candidate in four groups of departments by unemployment."""
    return combined.share_by_unemployment_quartile(*(lines(spark, data_dir, t) for t in (
        "vote_lines", "jobless_lines", "dept_lines")))


def vote_share_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of each candidate's departmental share on unemployment and wage."""
    return combined.vote_share_regression(*(lines(spark, data_dir, t) for t in (
        "vote_lines", "jobless_lines", "wage_lines", "dept_lines")))


def vote_unemployment_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of each candidate's share with unemployment and with the wage."""
    return combined.vote_unemployment_correlation(*(lines(spark, data_dir, t) for t in (
        "vote_lines", "jobless_lines", "wage_lines", "dept_lines")))


def commune_offences_vs_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communes' 2021 offence rates beside their turnout and leading candidate."""
    return combined.commune_offences_vs_votes(lines(spark, data_dir, "vote_lines"),
                                              lines(spark, data_dir, "offence_lines"))


def _line_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: lines(spark, data_dir, name) for name in LINE_TABLES}


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-header line too short for its layout, with its file and line number."""
    return audits.quarantine_bad_lines(_line_tables(spark, data_dir))


def dataset_line_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file set: files, header copies, blank, short, data and distinct data lines."""
    return audits.dataset_line_counts(_line_tables(spark, data_dir))


def numeric_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric field of every layout: values, empty, not numbers, decimal commas."""
    return audits.numeric_field_audit(_line_tables(spark, data_dir))


def unmatched_department_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes of each file set missing from the lookup (and lookup codes no result line uses)."""
    return audits.unmatched_department_codes(_line_tables(spark, data_dir))


def approx_turnout_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of station turnout per department."""
    return estimates.approx_turnout_percentiles(lines(spark, data_dir, "vote_lines"))


def approx_median_station_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median published share per department and candidate."""
    return estimates.approx_median_station_share(lines(spark, data_dir, "vote_lines"))


def sampled_national_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Early national share estimate from a reproducible random sample of stations."""
    return estimates.sampled_national_share(lines(spark, data_dir, "vote_lines"))


def department_similarity_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Departments chained together by share-profile distances of at most `max_distance`."""
    return estimates.department_similarity_components(lines(spark, data_dir, "vote_lines"))


def station_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations by their 12-candidate share profile with k-means."""
    return estimates.station_profile_clusters(lines(spark, data_dir, "vote_lines"))


def national_leader_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each whole hour h, the national totals over current messages received before h."""
    return feed.national_leader_by_hour(reports_feed(spark, data_dir))


def reporting_latency_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds from count to arrival of final reports, per department."""
    return feed.reporting_latency_by_department(reports_feed(spark, data_dir))


def feed_vs_file_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's final feed report with the published result file."""
    return feed.feed_vs_file_reconciliation(reports_feed(spark, data_dir),
                                            lines(spark, data_dir, "vote_lines"))


def feed_progress_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour by hour, the share of each department's stations with a final report."""
    return feed.feed_progress_by_department(reports_feed(spark, data_dir),
                                            lines(spark, data_dir, "vote_lines"))


def _feed_path(data_dir: str) -> str:
    return table_path(data_dir, "station_reports")


def live_department_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-department totals over each station's current message, from a fresh stream run."""
    return feed_jobs.live_department_totals(spark, _feed_path(data_dir),
                                            work_folder(spark, "live_department_totals"))


def station_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station table holding each station's latest valid report, from a fresh stream run."""
    return feed_jobs.station_upsert(spark, _feed_path(data_dir), work_folder(spark, "station_upsert"))


def late_report_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late or undated messages, from a fresh stream run."""
    return feed_jobs.late_report_quarantine(spark, _feed_path(data_dir),
                                            work_folder(spark, "late_report_quarantine"))


def malformed_report_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages breaking the content rules, from a fresh stream run."""
    return feed_jobs.malformed_report_quarantine(spark, _feed_path(data_dir),
                                                 work_folder(spark, "malformed_report_quarantine"))


def feed_message_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed without repeated deliveries, from a fresh stream run."""
    return feed_jobs.feed_message_dedup(spark, _feed_path(data_dir),
                                        work_folder(spark, "feed_message_dedup"))


def station_result_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each station's result with the time it was valid, from a fresh stream run."""
    return feed_jobs.station_result_history(spark, _feed_path(data_dir), work_folder(spark, "station_result_history"))


def approx_stations_reporting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stations with at least one message per department, from a fresh stream run."""
    return feed_jobs.approx_stations_reporting(spark, _feed_path(data_dir),
                                               work_folder(spark, "approx_stations_reporting"))


def reporting_progress_by_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per 15-minute window of count time, from a fresh stream run."""
    return feed_jobs.reporting_progress_by_window(spark, _feed_path(data_dir),
                                                  work_folder(spark, "reporting_progress_by_window"))


def publish_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five reports to a fresh folder under the session's checkpoint folder."""
    return publish.publish_reports(spark, _line_tables(spark, data_dir),
                                   work_folder(spark, "publish_reports"))


def load_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all typed tables and the quarantine of a delivery, and balance their lines."""
    return loads.load_delivery(spark, _line_tables(spark, data_dir), work_folder(spark, "load_delivery"))


def sql_over_tables(spark: SparkSession, data_dir: str, query: str = publish.EXAMPLE_QUERY) -> DataFrame:
    """Run SQL over the line tables and the typed tables derived from them."""
    tables = _line_tables(spark, data_dir)
    return publish.sql_over_tables(spark, query, {**tables, **publish.parsed_tables(tables)})


def turnout_vs_unemployment_by_commune(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each commune's turnout beside its department's turnout and 2021 unemployment."""
    return combined.turnout_vs_unemployment_by_commune(*(lines(spark, data_dir, t) for t in (
        "vote_lines", "jobless_lines", "dept_lines")))


def constituency_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted share and rank of each candidate per legislative constituency."""
    return election.constituency_results(lines(spark, data_dir, "vote_lines"))


def offence_rate_by_department_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offences per thousand inhabitants per department and year, 2016-2022."""
    return offences.offence_rate_by_department_year(lines(spark, data_dir, "offence_lines"))


def commune_vote_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much unemployment, wages and offences explain of each candidate's vote across communes."""
    return combined.commune_vote_factors(*(lines(spark, data_dir, t) for t in (
        "vote_lines", "offence_lines", "jobless_lines", "wage_lines", "dept_lines")))


def commune_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the commune lookup: names, constituencies, and which sources know each commune."""
    found = combined.commune_directory(lines(spark, data_dir, "vote_lines"), lines(spark, data_dir, "offence_lines"),
                                       reports_feed(spark, data_dir))
    return spark.read.parquet(publish_table(spark, work_folder(spark, "commune_directory"),
                                            lambda folder: found.write.parquet(folder)))


def turnout_outlier_communes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communes whose turnout lies far from that of their department's stations."""
    return combined.turnout_outlier_communes(lines(spark, data_dir, "vote_lines"), lines(spark, data_dir, "offence_lines"))


def election_night_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The projected national result for every hour of election night."""
    return feed.election_night_projection(reports_feed(spark, data_dir), lines(spark, data_dir, "vote_lines"))
