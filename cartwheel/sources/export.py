"""Writing reports for dashboards and reading them back unchanged.

Reports are small results; they are written whole to their own folder, replacing what was
there, and read back with the report's own schema so decimals, NULLs and labels survive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

_CSV = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}


def export_report(report: DataFrame, path: str) -> DataFrame:
    """Write a report to ``path`` as CSV with a header (overwriting) and read it back typed."""
    report.write.mode("overwrite").options(**_CSV).csv(path)
    return report.sparkSession.read.options(**_CSV).schema(report.schema).csv(path)


def write_dataset(report: DataFrame, path: str) -> DataFrame:
    """Write a report as Parquet to its own folder (replacing it) and read it back."""
    report.write.mode("overwrite").parquet(path)
    return report.sparkSession.read.parquet(path)
