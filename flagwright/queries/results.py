"""Queries over the QC results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flagwright.operators import exceptions, patients, quality, rule_sets, sketches
from flagwright.sources.tables import read_table


def ordered_exception_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's distinct exceptions with line numbers for paginating long reports."""
    return exceptions.number_exceptions(_read_results(spark, data_dir))


def exception_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failure totals by vendor, by rule and overall."""
    return exceptions.rollup(_read_results(spark, data_dir))


def case_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per failing case, with its failed rules, its latest note and whether it still fails."""
    return exceptions.case_worklist(_read_results(spark, data_dir))


def top_failing_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten patients by failed record count for each vendor."""
    return exceptions.top_failing_patients(_read_results(spark, data_dir))


def exception_audit_sample(
    spark: SparkSession, data_dir: str, seed: int = 1
) -> DataFrame:
    """Return a reproducible random sample of five failed records per vendor and rule."""
    return exceptions.audit_sample(_read_results(spark, data_dir), seed=seed)


def vendor_batch_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each vendor's failure rate per batch with its previous batch and with the other vendors."""
    return quality.batch_scorecard(_read_results(spark, data_dir))


def exception_fix_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the failing cases each vendor had fixed by their next check, per batch and rule."""
    return quality.fix_rates(_read_results(spark, data_dir))


def qc_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness and consistency of each vendor's text fields."""
    return quality.profile_fields(_read_results(spark, data_dir))


def rule_text_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rule's text variants across both result tables and identify its primary variant."""
    pharmacy_results = read_table(spark, data_dir, "qc_pharmacy_results")
    return quality.rule_wordings(
        _read_results(spark, data_dir).unionByName(
            pharmacy_results, allowMissingColumns=True
        )
    )


def rule_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of rules that fail on the same record, which can indicate shared causes or redundant rules."""
    return rule_sets.cooccurrence(_read_results(spark, data_dir))


def frequent_rule_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets, of any size, among the rules that each case fails."""
    return rule_sets.frequent_sets(_read_results(spark, data_dir))


def rule_review_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the rules so that reviewing them in order covers the failing cases fastest."""
    return rule_sets.review_priority(_read_results(spark, data_dir))


def patient_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group patient IDs that are linked by shared cases in the QC results or the flag history."""
    history = read_table(spark, data_dir, "flagged_history")
    return patients.resolve_patient_identities(
        _read_results(spark, data_dir).unionByName(history, allowMissingColumns=True)
    )


def approx_failing_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of patients and cases affected by each rule, per vendor and overall."""
    return sketches.estimate_rule_impact(_read_results(spark, data_dir))


def approx_heavy_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: the placeholder and test patient IDs that dominate the reports."""
    return sketches.find_heavy_hitter_patients(_read_results(spark, data_dir))


def _read_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "qc_results")
