"""Refresh the documents that the dashboard reads, each at its fixed place."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listlens.plans.comparison_document import comparison_sections
from listlens.plans.documents import Section, assemble, publish_snapshot, write_sections
from listlens.plans.metrics_document import attribution_table, metrics_sections
from listlens.settings import DEFAULT_AS_OF

METRICS_FILE, COMPARISON_FILE = "metrics.json", "comparison.json"


def _publish(spark: SparkSession, sections: list[Section], path: str, dry_run: bool) -> DataFrame:
    """Compute and publish a document; returns its sections."""
    values = write_sections(spark, sections)
    publish_snapshot(assemble(values), path, dry_run)
    return values


def publish_metrics(spark: SparkSession, root: str, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Replace the metrics document in the folder location; returns it as one row."""
    return assemble(_publish(spark, metrics_sections(spark, root, as_of), f"{location}/{METRICS_FILE}", False))


def publish_comparison(spark: SparkSession, root: str, location: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Replace the comparison document in the folder location; returns it as one row."""
    return assemble(_publish(spark, comparison_sections(spark, root, as_of), f"{location}/{COMPARISON_FILE}", False))


def publish_dashboard(spark: SparkSession, root: str, location: str, as_of=DEFAULT_AS_OF, dry_run: bool = False) -> DataFrame:
    """Replace both documents in the folder location and return what the dashboard merges from them.

    Returns section, document ('metrics' or 'comparison') and value (JSON text); of a
    section that both have, the comparison document's counts. With dry_run nothing is published.
    """
    attributed = attribution_table(spark, root, as_of)
    metrics = _publish(spark, metrics_sections(spark, root, as_of, attributed), f"{location}/{METRICS_FILE}", dry_run)
    compared = _publish(spark, comparison_sections(spark, root, as_of, attributed), f"{location}/{COMPARISON_FILE}", dry_run)
    return (
        metrics.join(compared, "section", "left_anti").select("section", F.lit("metrics").alias("document"), "value")
        .unionByName(compared.select("section", F.lit("comparison").alias("document"), "value")))
