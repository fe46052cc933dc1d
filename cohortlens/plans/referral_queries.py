"""Referral, profile and balance-table jobs over a folder of input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortlens.operators import cohorts, communities, effects, history, network, quads, referrals
from cohortlens.session import scratch_path
from cohortlens.sources.sinks import write_table
from cohortlens.sources.tables import read_table, table_path


def _initial(spark, data_dir):
    return read_table(spark, data_dir, "initial_referrals")


def _full(spark, data_dir):
    return read_table(spark, data_dir, "full_referrals")


def _quads(spark, data_dir):
    return read_table(spark, data_dir, "estimation_quads")


def _hrr(spark, data_dir):
    return read_table(spark, data_dir, "hrr_areas")


def same_region_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrals.same_region_referrals(_full(spark, data_dir))


def mainland_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrals.mainland_regions(_hrr(spark, data_dir))


def mainland_same_region_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrals.mainland_same_region_referrals(_full(spark, data_dir), _hrr(spark, data_dir))


def movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrals.movers(_initial(spark, data_dir))


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrals.out_degree(_initial(spark, data_dir))


def out_degree_same_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrals.out_degree_same_region(_full(spark, data_dir))


def estimation_members(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrals.estimation_members(_quads(spark, data_dir))


def doctor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrals.doctor_profiles(_initial(spark, data_dir))


def specialist_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrals.specialist_profiles(_initial(spark, data_dir))


def provider_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    initial = _initial(spark, data_dir)
    return referrals.provider_roster(referrals.doctor_profiles(initial),
                                     referrals.specialist_profiles(initial))


def provider_inclusion(spark: SparkSession, data_dir: str) -> DataFrame:
    initial = _initial(spark, data_dir)
    roster = referrals.provider_roster(referrals.doctor_profiles(initial),
                                       referrals.specialist_profiles(initial))
    return referrals.provider_inclusion(roster, referrals.estimation_members(_quads(spark, data_dir)),
                                        referrals.out_degree(initial))


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return cohorts.cohort_summary(provider_inclusion(spark, data_dir))


def balance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship balance table: degree from the initial referrals, ids matched alone."""
    return cohorts.balance_table(cohort_summary(spark, data_dir))


def balance_table_matched_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    initial = _initial(spark, data_dir)
    roster = referrals.provider_roster(referrals.doctor_profiles(initial),
                                       referrals.specialist_profiles(initial))
    included = referrals.provider_inclusion(
        roster, referrals.estimation_members(_quads(spark, data_dir)),
        referrals.out_degree(initial), match_role=True)
    return cohorts.balance_table(cohorts.cohort_summary(included))


def balance_table_same_region_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    initial = _initial(spark, data_dir)
    roster = referrals.provider_roster(referrals.doctor_profiles(initial),
                                       referrals.specialist_profiles(initial))
    included = referrals.provider_inclusion(
        roster, referrals.estimation_members(_quads(spark, data_dir)),
        referrals.out_degree_same_region(_full(spark, data_dir)))
    return cohorts.balance_table(cohorts.cohort_summary(included))


def balance_table_num_ref(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier variant: mean first-row ``num_ref`` instead of degree, infinities kept."""
    initial = _initial(spark, data_dir)
    roster = referrals.provider_roster(referrals.doctor_profiles(initial),
                                       referrals.specialist_profiles(initial), keep=("num_ref",))
    included = referrals.provider_inclusion(
        roster, referrals.estimation_members(_quads(spark, data_dir)), None)
    summary = cohorts.cohort_summary(included, referrals_col="num_ref", keep_infinite=True)
    return cohorts.balance_table(summary, cohorts.SINGULAR)


def specialist_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    # A direct file read: file order comes from the scan's metadata columns.
    pairs = spark.read.parquet(table_path(data_dir, "referral_pairs"))
    return referrals.specialist_quality(pairs)


def mover_destination_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrals.mover_destination_share(_initial(spark, data_dir))


def mover_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrals.mover_flows(_initial(spark, data_dir), _hrr(spark, data_dir))


def profile_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrals.profile_conflicts(_initial(spark, data_dir))


def quad_providers_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrals.quad_providers_missing(_quads(spark, data_dir), _initial(spark, data_dir))


def estimation_sample_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrals.estimation_sample_by_year(_quads(spark, data_dir))


def specialist_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.specialist_in_degree(_full(spark, data_dir))


def approx_specialist_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.approx_specialist_in_degree(_full(spark, data_dir))


def approx_out_degree_same_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.approx_out_degree_same_region(_full(spark, data_dir))


def dual_role_providers(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.dual_role_providers(_full(spark, data_dir))


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.degree_distribution(_full(spark, data_dir))


def region_referral_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.region_referral_flows(_full(spark, data_dir))


def region_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.region_retention(_full(spark, data_dir))


def quad_twfe_logit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Two-way fixed-effects logit of referral formation on the informative quads."""
    return quads.quad_logit(quads.quad_design(_quads(spark, data_dir), _initial(spark, data_dir)))


def referral_homophily(spark: SparkSession, data_dir: str) -> DataFrame:
    return referrals.referral_homophily(_initial(spark, data_dir))


def referral_homophily_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Same-attribute referral shares within each doctor region, against that region's mix."""
    return referrals.referral_homophily_by_region(_initial(spark, data_dir))


def mover_homophily_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each mover's same-race and same-sex referral shares at origin and destination."""
    return referrals.mover_homophily_shift(_initial(spark, data_dir))


def balance_table_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The balance table per Year of the providers' first rows."""
    return cohorts.balance_table(
        cohorts.cohort_summary(provider_inclusion(spark, data_dir), by=("Year",)), by=("Year",))


def quad_twfe_logit_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two-way fixed-effects logit on same race and same sex, for each year."""
    return quads.quad_logit_by_year(_quads(spark, data_dir), _initial(spark, data_dir))


def build_estimation_quads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw quads from the initial referrals and write them as an ``estimation_quads`` table."""
    path = write_table(quads.draw_quads(_initial(spark, data_dir)),
                       table_path(scratch_path(spark, "quads"), "estimation_quads"))
    return spark.read.parquet(path)


def connected_referral_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sets of doctors and specialists within which fixed effects can be compared."""
    return network.connected_referral_sets(_full(spark, data_dir))


def mover_event_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Referral ties of moving doctors by year since the move."""
    return network.mover_event_study(_full(spark, data_dir), _initial(spark, data_dir))


def referral_race_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Yearly referral flows by race; each provider's race and its source are written too."""
    races = network.provider_races(read_table(spark, data_dir, "race_roster"),
                                   read_table(spark, data_dir, "race_predictions"))
    path = write_table(races, f"{scratch_path(spark, 'race_flows')}/provider_races")
    return network.referral_race_flows(_full(spark, data_dir), spark.read.parquet(path))


def referrals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every referral with both providers' attributes as known in its year."""
    return history.referrals_as_of(_full(spark, data_dir), _initial(spark, data_dir))


def build_initial_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the doctors who moved and write their referrals since as ``initial_referrals``."""
    rows = history.moved_referrals(_full(spark, data_dir), read_table(spark, data_dir, "race_roster"),
                                   specialist_quality(spark, data_dir))
    path = write_table(rows, table_path(scratch_path(spark, "movers"), "initial_referrals"))
    return spark.read.parquet(path)


def build_choice_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the choice sets of the moving doctors' referrals as ``logit_choices``."""
    path = write_table(history.choice_sets(_initial(spark, data_dir)),
                       table_path(scratch_path(spark, "choices"), "logit_choices"))
    return spark.read.parquet(path)


def provider_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each doctor and specialist contributes to the number of shared patients."""
    return effects.provider_effects(_full(spark, data_dir))


def referral_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of providers that refer mostly among themselves, beside their usual regions."""
    return communities.referral_communities(read_table(spark, data_dir, "full_referrals"))
