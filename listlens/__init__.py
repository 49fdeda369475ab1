"""listlens: newsletter audience analytics on Spark.

Reads raw extracts of a newsletter's subscribers, sign-up records, daily list
snapshots, sends, clicks, story placements, articles, quiz answers and
sponsorship lines, and computes acquisition attribution, engagement, growth,
survival curves, cohort retention, content and revenue rankings,
period-over-period comparisons and a weekly digest.  Every report is a lazy
DataFrame built from the DataFrame API, so Catalyst prunes columns, pushes
filters into the Parquet scans and plans the shuffles.
"""

from listlens.settings import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
