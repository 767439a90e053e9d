"""Every job as a function of (spark, tables_dir): read the tables of one folder, return the result.

These functions only declare plans; nothing runs until the caller acts on the
returned DataFrame.  Jobs that must also write (the master, the ledger, the
reports) have a companion in `burnlink.plans.jobs`.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from burnlink.operators import evidence as EV
from burnlink.operators import feed_quality as FQ
from burnlink.operators import ledger as LG
from burnlink.operators import modeling as MD
from burnlink.operators import names as NM
from burnlink.operators import rollup as R
from burnlink.operators import scoring as SC
from burnlink.operators import search as SR
from burnlink.operators import subsets as SB
from burnlink.operators import unmapped as UM
from burnlink.operators import worklist as WL
from burnlink.session import reliable_checkpoint
from burnlink.sources import ledger_text as LT
from burnlink.sources import series_docs as SD
from burnlink.sources.tables import Tables
from burnlink.streaming import jobs as ST

# Run date stamped on outcomes by the registered jobs, so their output is reproducible.
DEFAULT_RUN_DATE = "2020-01-31"

# Months of the default window, the most that two series can have in common.
WINDOW_MONTHS = 53

# Nominations posted from here on count as new when the master is refreshed.
MASTER_CUTOFF = dt.datetime(2018, 6, 1)

# The plant that `plant_slice` shows unless told otherwise.
SAMPLE_PLANT = 50007


def _master(t: Tables) -> DataFrame:
    return R.build_master(t.nominations, t.location_roles, t.roles, t.location_plants, t.plants)


def _rolled_up(t: Tables) -> Tables:
    """The tables with the nominations rolled up by month and role, written once for jobs that need them several times."""
    t.nominations = reliable_checkpoint(t.spark)(R.monthly_feed(t.nominations))
    return t


def _reported(t: Tables) -> DataFrame:
    return SD.load_series_docs(t.plant_series_docs)


def _parsed_log(t: Tables) -> DataFrame:
    return LT.parse_attribution_log(t.attribution_log)


# ---- rollup -----------------------------------------------------------------


def build_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly signed volume per (month, location_id, plant_code) over the default window."""
    return _master(Tables(spark, tables_dir))


def ordered_master_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master with each row's position within its plant (location, then month)."""
    return R.ordered_master(_master(Tables(spark, tables_dir)))


def location_plant_map(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(location_id, plant_code) per bridge row whose plant exists."""
    t = Tables(spark, tables_dir)
    return R.location_plant_map(t.location_plants, t.plants)


def nomination_star_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-level nominations in the window with location, sign, plant and both signed measures."""
    t = Tables(spark, tables_dir)
    return R.nomination_star_join(t.nominations, t.location_roles, t.roles, t.location_plants, t.plants)


def plant_monthly_scheduled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly signed scheduled volume per plant (the live-mode measure)."""
    t = Tables(spark, tables_dir)
    return R.plant_monthly_scheduled(t.nominations, t.location_roles, t.roles, t.location_plants, t.plants)


def plant_monthly_nominated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One nominated total per plant and month, with the number of master rows behind it."""
    return R.plant_monthly_nominated(_master(Tables(spark, tables_dir)))


def location_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plant's distinct master locations in ascending order."""
    return R.location_sets(_master(Tables(spark, tables_dir)))


def master_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plants, locations and rows of the master and rows of the mapping."""
    t = Tables(spark, tables_dir)
    return R.master_counts(_master(t), R.location_plant_map(t.location_plants, t.plants))


def location_contribution_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's share of its plant's monthly nominated volume."""
    return R.location_contribution_share(_master(Tables(spark, tables_dir)))


def shared_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations mapped to two or more plant codes."""
    t = Tables(spark, tables_dir)
    return R.shared_locations(R.location_plant_map(t.location_plants, t.plants))


# ---- series documents --------------------------------------------------------


def load_series_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly reported burn per plant from its latest readable document."""
    return _reported(Tables(spark, tables_dir))


def series_metadata(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Position and period range of each plant's burn series."""
    return SD.series_metadata(Tables(spark, tables_dir).plant_series_docs)


def series_doc_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """State of every distinct landed document and which one is used."""
    return SD.series_doc_quality(Tables(spark, tables_dir).plant_series_docs)


def series_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly values that changed between a plant's first and last readable fetch."""
    return SD.series_revisions(Tables(spark, tables_dir).plant_series_docs)


def plant_series_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing or NULL months of each reported series within the window."""
    return SD.reported_gaps(_reported(Tables(spark, tables_dir)))


# ---- scoring -----------------------------------------------------------------


def aligned_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported and nominated volume per plant on their common months."""
    t = Tables(spark, tables_dir)
    return SC.aligned_series(R.plant_monthly_nominated(_master(t)), _reported(t))


def plant_r2_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """R-squared and overlap of every plant in the master, ignoring the ledger."""
    t = Tables(spark, tables_dir)
    return SC.plant_r2_scores(_master(t), _reported(t))


def attribute_plants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score and classify every master plant that no ledger line names yet."""
    t = Tables(spark, tables_dir)
    return SC.attribute_plants(
        _master(t), _reported(t), LG.logged_plants(_parsed_log(t)), run_date=DEFAULT_RUN_DATE
    )


def attribute_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live mode: plant scores on scheduled volume, one row per mapping row."""
    t = Tables(spark, tables_dir)
    monthly = R.plant_monthly_scheduled(t.nominations, t.location_roles, t.roles, t.location_plants, t.plants)
    return SC.attribute_pairs(
        monthly, R.location_plant_map(t.location_plants, t.plants), _reported(t), run_date=DEFAULT_RUN_DATE
    )


def comparison_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both aligned series of every plant in long form, for the review chart."""
    t = Tables(spark, tables_dir)
    return SC.comparison_series(_master(t), _reported(t))


def undefined_plants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plants that cannot be scored, with the reason."""
    t = Tables(spark, tables_dir)
    return SC.undefined_plants(_master(t), _reported(t))


def location_r2_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mapped location scored alone against its plant's burn."""
    t = Tables(spark, tables_dir)
    return SC.location_r2_scores(_master(t), _reported(t))


def leave_one_out_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of multi-location plants with each location left out."""
    t = Tables(spark, tables_dir)
    return SC.leave_one_out_r2(_master(t), _reported(t))


def best_location_subset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The best-scoring subset of each plant's locations."""
    t = Tables(spark, tables_dir)
    return SB.best_location_subset(_master(t), _reported(t))


def lagged_r2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores with the reported series shifted one month either way."""
    t = Tables(spark, tables_dir)
    return SC.lagged_r2(_master(t), _reported(t))


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram of plant scores by verdict (empty ledger)."""
    t = Tables(spark, tables_dir)
    return SC.score_distribution(SC.outcomes(_master(t), _reported(t), DEFAULT_RUN_DATE))


def threshold_sensitivity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Confirmed and rejected counts at thresholds 0.30 to 0.80."""
    t = Tables(spark, tables_dir)
    return SC.threshold_sensitivity(SC.plant_r2_scores(_master(t), _reported(t)))


# ---- ledger ------------------------------------------------------------------


def parse_attribution_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger lines as typed fields, unreadable lines flagged."""
    return _parsed_log(Tables(spark, tables_dir)).drop("loc_id")


def consolidate_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The results report over all three logs."""
    return LG.consolidate_results(_parsed_log(Tables(spark, tables_dir)))


def ledger_text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New outcomes rendered as ledger lines, routed by verdict."""
    return LT.render_ledger_lines(attribute_plants(spark, tables_dir))


def ledger_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest outcome per plant after merging new outcomes into the ledger."""
    t = Tables(spark, tables_dir)
    parsed = _parsed_log(t)
    new = SC.attribute_plants(_master(t), _reported(t), LG.logged_plants(parsed), run_date=DEFAULT_RUN_DATE)
    return LG.ledger_upsert(parsed, new)


def retry_undefined_plants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescore of plants whose every logged outcome is undefined."""
    t = Tables(spark, tables_dir)
    return LG.retry_undefined_plants(_master(t), _reported(t), _parsed_log(t), DEFAULT_RUN_DATE)


def rescore_changed_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rescore of logged plants whose location set changed."""
    t = Tables(spark, tables_dir)
    return LG.rescore_changed_mappings(_master(t), _reported(t), _parsed_log(t), DEFAULT_RUN_DATE)


def pending_plants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master plants not yet logged."""
    t = Tables(spark, tables_dir)
    return LG.pending_plants(_master(t), _parsed_log(t))


def analyzed_plants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged plants, how often and in which logs."""
    return LG.analyzed_plants(_parsed_log(Tables(spark, tables_dir)))


def status_changes_between_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plants whose verdict changed between their first and latest line."""
    return LG.status_changes_between_runs(_parsed_log(Tables(spark, tables_dir)))


def duplicate_ledger_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plants logged more than once."""
    return LG.duplicate_ledger_entries(_parsed_log(Tables(spark, tables_dir)))


def ledger_score_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged score against the score of the current data."""
    t = Tables(spark, tables_dir)
    return LG.ledger_score_drift(_master(t), _reported(t), _parsed_log(t))


def mapping_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logged plants whose mapped locations changed or left the master."""
    t = Tables(spark, tables_dir)
    return LG.mapping_changes(_master(t), _parsed_log(t))


# ---- worklist ----------------------------------------------------------------


def location_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow-listed owner and details of every named location."""
    t = Tables(spark, tables_dir)
    return WL.location_owners(t.locations, t.pipeline_attributes)


def _worklist(t: Tables, keep=()) -> DataFrame:
    results = LG.consolidate_results(_parsed_log(t))
    return WL.analyst_worklist(results, WL.location_owners(t.locations, t.pipeline_attributes), keep)


def analyst_worklist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The analyst review list over all ledger results."""
    return _worklist(Tables(spark, tables_dir))


def worklist_resume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Worklist rows still to add when the confirmed log's rows are already on the worklist."""
    t = Tables(spark, tables_dir)
    rows = _worklist(t, keep=("log_name",))
    existing = rows.where(rows["log_name"] == "confirmed").drop("log_name")
    return WL.worklist_resume(rows.drop("log_name"), existing)


def analyst_workload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review items per analyst and status."""
    return WL.analyst_workload(_worklist(Tables(spark, tables_dir), keep=("status",)))


# ---- feed quality and network --------------------------------------------------


def nomination_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly quality counts of the nomination feed."""
    t = Tables(spark, tables_dir)
    return FQ.nomination_quality_report(t.nominations, t.location_roles)


def duplicate_nominations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Nomination rows that occur more than once."""
    return FQ.duplicate_nominations(Tables(spark, tables_dir).nominations)


def late_nominations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Late rows per month and location role."""
    return FQ.late_nominations(Tables(spark, tables_dir).nominations)


# ---- search and models ---------------------------------------------------------


def candidate_location_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five best unmapped locations on each plant's pipelines."""
    t = _rolled_up(Tables(spark, tables_dir))
    return SR.candidate_location_search(
        _master(t), _reported(t), t.nominations, t.location_roles, t.roles, t.locations
    )


def greedy_mapping_expansion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each plant's mapping grown greedily while the score improves."""
    t = _rolled_up(Tables(spark, tables_dir))
    return SR.greedy_mapping_expansion(
        _master(t), _reported(t), t.nominations, t.location_roles, t.roles, t.locations,
        checkpoint=reliable_checkpoint(spark),
    )


def plant_regression_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Slope and intercept of nominated on reported volume per plant."""
    t = Tables(spark, tables_dir)
    return MD.plant_regression_fit(_master(t), _reported(t))


def reconciliation_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant months far from the plant's fitted line."""
    t = Tables(spark, tables_dir)
    return MD.reconciliation_outliers(_master(t), _reported(t))


def nonneg_location_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-negative per-location weights that best reproduce each plant's burn."""
    t = Tables(spark, tables_dir)
    return MD.nonneg_location_weights(_master(t), _reported(t))


def mapping_status_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted verdict of unlogged plants from a classifier trained on logged ones."""
    t = _rolled_up(Tables(spark, tables_dir))
    return MD.mapping_status_classifier(_master(t), _reported(t), LG.latest_prior(_parsed_log(t)), reliable_checkpoint(spark))


def burn_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next month's reported burn per plant from nominations to date."""
    t = Tables(spark, tables_dir)
    always = {"start": "0001-01-01", "end": "9999-12-31"}
    master = R.build_master(t.nominations, t.location_roles, t.roles, t.location_plants, t.plants, **always)
    return MD.burn_forecast(R.plant_monthly_nominated(master), _reported(t))


# ---- streaming -------------------------------------------------------------------


def stream_master_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The master kept current by a stream over the nominations."""
    return ST.stream_master_monthly(spark, tables_dir)


def stream_late_adjustments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master cells split into on-time volume and later corrections, from a stream."""
    return ST.stream_late_adjustments(spark, tables_dir)


def stream_daily_location_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily net volume per location from the live feed; gas days close a week after they end."""
    return ST.stream_daily_location_volume(spark, tables_dir)


def stream_attribution_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant scores kept current as nominations arrive."""
    return ST.stream_attribution_updates(spark, tables_dir)


def stream_ledger_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current verdict per plant from the ledger lines followed as a stream."""
    return ST.stream_ledger_status(spark, tables_dir)


# ---- further reports -------------------------------------------------------------


def latest_readable_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reported burn from each plant's newest readable document, falling back past unreadable fetches."""
    return SD.latest_readable_series(Tables(spark, tables_dir).plant_series_docs)


def plant_code_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plant codes shared by several plant ids."""
    t = Tables(spark, tables_dir)
    return R.plant_code_conflicts(t.plants, t.location_plants)


def outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plants per verdict of a scoring run with an empty ledger, and their share of the run."""
    t = Tables(spark, tables_dir)
    return LG.outcome_counts(SC.outcomes(_master(t), _reported(t), DEFAULT_RUN_DATE))


def plant_slice(spark: SparkSession, tables_dir: str, plant_code: int = SAMPLE_PLANT) -> DataFrame:
    """One plant's monthly volumes, a row per location and month."""
    return R.plant_slice(_master(Tables(spark, tables_dir)), plant_code)


def plant_month_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each plant month comes from locations that several plants share."""
    t = Tables(spark, tables_dir)
    return R.plant_month_contributions(_master(t), R.location_plant_map(t.location_plants, t.plants))


def min_overlap_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plants per verdict for each minimum number of common months, up to the whole window."""
    t = Tables(spark, tables_dir)
    return SC.min_overlap_effect(SC.outcomes(_master(t), _reported(t), DEFAULT_RUN_DATE), WINDOW_MONTHS)


def worklist_by_status_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The worklist in the order of review, with each row's position."""
    rows = _worklist(Tables(spark, tables_dir), keep=("log_name", "line_no", "status"))
    return WL.worklist_by_status(rows, reliable_checkpoint(spark))


def daily_burn_estimate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The estimated burn per gas day of plants with a confirmed mapping."""
    t = Tables(spark, tables_dir)
    lookup = R.mapping_lookup(t.location_roles, t.roles, t.location_plants, t.plants)
    return MD.daily_burn_estimate(t.nominations, lookup, _reported(t))


def mapping_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The month from which a plant's nominations relate differently to its reported burn."""
    t = Tables(spark, tables_dir)
    return MD.mapping_breaks(_master(t), _reported(t))


def attribution_round(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The worklist over the ledger as a scoring round leaves it: its lines so far and those of the pending plants."""
    t = Tables(spark, tables_dir)
    parsed = _parsed_log(t)
    scored = SC.attribute_plants(_master(t), _reported(t), LG.logged_plants(parsed), run_date=DEFAULT_RUN_DATE)
    new = LT.with_ledger_line(scored).select("log_name", F.lit(None).cast("long").alias("line_no"), "line")
    results = [LG.consolidate_results(p).withColumn("source", F.lit(s)) for p, s in ((parsed, "prior"), (LT.parse_attribution_log(new), "new"))]
    both = results[0].unionByName(results[1]).withColumnRenamed("date_attr", "run_date")
    kept = ("source", "run_date", "status")
    rows = WL.analyst_worklist(both, WL.location_owners(t.locations, t.pipeline_attributes), kept)
    return rows.select(*kept, *WL.WORKLIST_COLUMNS)


def unmapped_plant_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five unmapped locations for each plant that has a burn series but no mapping."""
    t = Tables(spark, tables_dir)
    mapping = R.location_plant_map(t.location_plants, t.plants)
    return UM.unmapped_plant_search(t.nominations, t.location_roles, t.roles, t.location_plants, mapping, t.plants, _reported(t))


def remapping_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A new location for each plant without a confirmed mapping, none of them for two plants."""
    t = _rolled_up(Tables(spark, tables_dir))
    mapping = R.location_plant_map(t.location_plants, t.plants)
    outcomes = SC.outcomes(_master(t), _reported(t), DEFAULT_RUN_DATE)
    return UM.remapping_plan(
        t.nominations, t.location_roles, t.roles, mapping, t.plants, _reported(t), outcomes, reliable_checkpoint(spark)
    )


def name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three locations whose names are most like each plant's."""
    t = Tables(spark, tables_dir)
    return NM.name_matches(t.plants, t.locations, t.location_plants)


def ledger_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ledger brought up to date: new, retried, remapped and kept outcomes."""
    t = Tables(spark, tables_dir)
    prior = LG.latest_outcomes(LG.logged_outcomes(_parsed_log(t), "prior"))
    return LG.ledger_refresh(_master(t), _reported(t), prior, DEFAULT_RUN_DATE).drop("n_months")


def refresh_master(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Master cells that nominations posted since the last build touch, before and after them."""
    t = Tables(spark, tables_dir)
    return R.refreshed_cells(t.nominations, t.location_roles, t.roles, t.location_plants, t.plants, MASTER_CUTOFF)


def stale_mappings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plants whose score rests on data that ends three months or more before the window."""
    t = Tables(spark, tables_dir)
    return EV.stale_mappings(_master(t), _reported(t))


def overlap_needed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often a verdict after k common months is already the final one."""
    t = Tables(spark, tables_dir)
    return EV.overlap_needed(_master(t), _reported(t))


def burn_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The share of each month's reported burn by the verdict of its plant."""
    t = Tables(spark, tables_dir)
    return EV.burn_coverage(_master(t), _reported(t))


def burn_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's burn of confirmed plants beside what earlier months foretell from its nominations."""
    t = Tables(spark, tables_dir)
    return EV.burn_backtest(_master(t), _reported(t))
